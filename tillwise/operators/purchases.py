"""Purchases to replay, as ordered ticket totals built from clean lines or from the till feed."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup, composite_sort_key, utc_date
from tillwise.functions.parsing import contains_any
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.skew import Blocks
from tillwise.settings import SplitCalendar, ReplayPhase

# A replayed line is online if its channel contains one of these words. Unlike in the features, 'e-store' is not online.
ONLINE_WORDS = ("estore", "online")
TOTALS = ("n_tickets", "n_lines", "n_online", "sales", "discount")
TICKET_KEY = ["ticket_id", "card_code", "phase"]
# One salt per bit of a bigint bitmask.
GIFT_SALTS = 64


@dataclass(frozen=True)
class Purchases:
    """Tickets to apply to profiles, and the order in which each card's tickets are applied.

    ``tickets`` has one row per ticket: ``TICKET_KEY``, a unique ``ticket_no``, ``ticket_date``, the ``TOTALS``, the
    resulting ``recency``, and the ordering columns of ``blocks``. ``gifts`` has ``card_code``, ``phase``, the same
    ordering columns and ``gift_discount``: the discounts on the free lines that precede a ticket's first paid line.
    """

    tickets: DataFrame
    gifts: DataFrame
    blocks: Blocks

    def in_phase(self, phase: ReplayPhase) -> "Purchases":
        """Filter the tickets and gifts to one phase."""
        is_in_phase = F.col("phase") == phase.name
        return replace(
            self,
            tickets=self.tickets.filter(is_in_phase),
            gifts=self.gifts.filter(is_in_phase),
        )

    def corrected(
        self, index: Mapping[int, float], phase: ReplayPhase, into: str = "sales"
    ) -> "Purchases":
        """Divide one phase's sales, but not its discounts, by the seasonal index of each ticket's month."""
        adjusted = F.when(
            F.col("phase") == phase.name,
            F.try_divide("sales", lookup(index, F.month("ticket_date"))),
        )
        return replace(
            self, tickets=self.tickets.withColumn(into, F.coalesce(adjusted, "sales"))
        )

    def counted_per_ticket(self) -> "Purchases":
        """Count frequency and online share per ticket, as the features do, instead of per line."""
        ticket_counts = {
            "n_lines": F.col("n_tickets"),
            "n_online": F.least("n_online", "n_tickets"),
        }
        return replace(self, tickets=self.tickets.withColumns(ticket_counts))

    def waived_discounts(self) -> DataFrame:
        """Sum the discounts on gifts before each card's first paid line, as ``waived_discount``.

        A card with no spend has a discount ratio of 0, so these discounts never count towards the ratio.
        """
        sort_key = composite_sort_key(F.unix_date("ticket_date"), "ticket_no")
        first_paid = (
            self.tickets.filter(F.col("sales") > 0)
            .groupBy("card_code")
            .agg(F.min(sort_key).alias("first_paid"))
        )
        return (
            self.blocks.look_up(self.gifts, first_paid)
            .filter(sort_key <= F.col("first_paid"))
            .groupBy("card_code")
            .agg(F.sum("gift_discount").alias("waived_discount"))
        )


def replayed_lines(lines: DataFrame, calendar: SplitCalendar) -> DataFrame:
    """Select the clean lines to replay, and add their ``phase`` and the replay sort key ``place``.

    A gift, which is a free line with a discount, also gets a ``gift_salt``.
    """
    day = F.col("transaction_date")
    is_gift = (F.col("sales_eur") == 0) & (F.col("discount_eur") > 0)
    eligible = filter_lines_with_card(lines).filter(
        _is_in_replay_period(day, calendar) & F.col("ticket_id").isNotNull()
    )
    return eligible.withColumns(
        {
            "phase": _phase_for_day(day, calendar),
            "place": composite_sort_key(F.unix_date(day), "row_no"),
            "gift_salt": F.when(is_gift, F.pmod(F.hash("row_no"), GIFT_SALTS)),
        }
    )


def ticket_totals(lines: DataFrame, calendar: SplitCalendar) -> DataFrame:
    """Aggregate ``replayed_lines`` to one row per ticket. A ticket is applied as a whole, ordered by its first line."""
    return lines.groupBy(*TICKET_KEY).agg(
        F.min("transaction_date").alias("ticket_date"),
        F.min_by("row_no", "place").alias("ticket_no"),
        F.min(F.when(F.col("sales_eur") > 0, F.col("place"))).alias("first_paid_place"),
        F.expr("bit_or(shiftleft(1L, gift_salt))").alias("gift_salts"),
        _days_to_phase_end(F.max("transaction_date"), calendar).alias("recency"),
        F.lit(1).alias("n_tickets"),
        F.count("*").alias("n_lines"),
        F.count_if(contains_any("channel", ONLINE_WORDS)).alias("n_online"),
        F.sum("sales_eur").alias("sales"),
        F.sum("discount_eur").alias("discount"),
    )


def purchases_from_lines(lines: DataFrame, tickets: DataFrame) -> Purchases:
    """Build purchases from ``replayed_lines`` and their ``ticket_totals``, which are reused and should be persisted."""
    blocks = Blocks.measure(tickets, "card_code", "ticket_date", "ticket_no")
    # Salted join: replicate each ticket once per gift salt. Most have no gifts, and a skewed ticket is spread evenly.
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(GIFT_SALTS - 1)),
        lambda salt: F.bit_get("gift_salts", salt) == 1,
    )
    salted_tickets = tickets.filter(F.col("gift_salts").isNotNull()).withColumn(
        "gift_salt", F.explode(salts)
    )
    gifts = (
        lines.join(hint_sort_merge_join(salted_tickets), [*TICKET_KEY, "gift_salt"])
        .filter(
            F.col("first_paid_place").isNull()
            | (F.col("place") < F.col("first_paid_place"))
        )
        .groupBy("card_code", "phase", *blocks.order)
        .agg(F.sum("discount_eur").alias("gift_discount"))
    )
    return Purchases(tickets.drop("first_paid_place", "gift_salts"), gifts, blocks)


def purchases_from_feed(messages: DataFrame, calendar: SplitCalendar) -> DataFrame:
    """Filter valid till feed messages, with baskets already summed, to the replay period and add their ``TOTALS``."""
    day = utc_date("sold_at")
    return messages.filter(_is_in_replay_period(day, calendar)).withColumns(
        {
            "phase": _phase_for_day(day, calendar),
            "recency": _days_to_phase_end(day, calendar),
            "n_tickets": F.lit(1),
            "n_online": F.when(
                contains_any("channel", ONLINE_WORDS), F.col("n_lines")
            ).otherwise(0),
            "sales": F.col("sales_eur"),
            "discount": F.col("discount_eur"),
        }
    )


def _phase_for_day(day: Column, calendar: SplitCalendar) -> Column:
    """Return the phase name for a day in the replay period."""
    first, second = calendar.phases
    return F.when(day <= first.end, first.name).otherwise(second.name)


def _days_to_phase_end(day: Column, calendar: SplitCalendar) -> Column:
    """Return the number of days from a day in the replay period to the end of its phase."""
    first, second = calendar.phases
    return F.date_diff(
        F.when(day <= first.end, first.end).otherwise(second.end), day
    ).cast("double")


def _is_in_replay_period(day: Column, calendar: SplitCalendar) -> Column:
    """Check whether a day falls within one of the replay phases."""
    return day.between(calendar.split_date, calendar.second_phase_end)
