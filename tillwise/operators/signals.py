"""Detect purchase signals that tend to precede a segment change, and assign each a due date."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import lookup
from tillwise.functions.parsing import contains_any
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.rollup import period_features
from tillwise.operators.skew import Blocks
from tillwise.operators.totals import monthly_totals
from tillwise.settings import SignalThresholds, RetailerVocabulary

# Number of days marketing has to act on each signal.
DAYS_TO_ACT = {
    "fading": 1,
    "accelerating": 3,
    "first_online": 0,
    "full_price": 7,
    "second_purchase": 0,
}


def card_tickets(lines: DataFrame, vocabulary: RetailerVocabulary) -> DataFrame:
    """Aggregate lines to one row per card and ticket, using the earliest date and the lowest ``row_no``."""
    return (
        filter_lines_with_card(lines)
        .filter(F.col("ticket_id").isNotNull())
        .groupBy("card_code", "ticket_id")
        .agg(
            F.min("transaction_date").alias("ticket_date"),
            F.min("row_no").alias("ticket_no"),
            F.max(contains_any("channel", vocabulary.online_words).cast("int")).alias(
                "n_online"
            ),
            F.sum("sales_eur").alias("sales"),
            F.sum("discount_eur").alias("discount"),
        )
    )


def detect_warning_signals(
    lines: DataFrame,
    tickets: DataFrame,
    profiles: DataFrame,
    as_of: date,
    thresholds: SignalThresholds,
) -> DataFrame:
    """Return one row per card and signal, given the lines through ``as_of`` and their materialised ``card_tickets``."""
    trend_signals = _detect_fading_cards(lines, as_of, thresholds).unionByName(
        _detect_accelerating_cards(tickets, profiles, as_of, thresholds)
    )
    signals = _detect_behaviour_changes(tickets, thresholds).unionByName(
        trend_signals.withColumn("signal_date", F.lit(as_of)), allowMissingColumns=True
    )
    return signals.withColumn(
        "due_date", F.date_add("signal_date", lookup(DAYS_TO_ACT, "signal"))
    )


def _detect_fading_cards(
    lines: DataFrame, as_of: date, thresholds: SignalThresholds
) -> DataFrame:
    """Find cards that exceed the inactivity threshold and have a negative monthly spend trend."""
    cards = period_features(monthly_totals(lines, dimensions=()), as_of)
    is_fading = (F.col("recency_days") > thresholds.silent_days) & (
        F.col("trend_spend_monthly") < 0
    )
    return cards.filter(is_fading).select("card_code", F.lit("fading").alias("signal"))


def _detect_accelerating_cards(
    tickets: DataFrame, profiles: DataFrame, as_of: date, thresholds: SignalThresholds
) -> DataFrame:
    """Find cards with a high curiosity score whose ticket count has at least doubled in the last ``doubling_days``."""
    n_prior_tickets = F.count_if(
        F.col("ticket_date") <= as_of - timedelta(thresholds.doubling_days)
    )
    doubling_flags = tickets.groupBy("card_code").agg(
        ((n_prior_tickets > 0) & (F.count("*") >= 2 * n_prior_tickets)).alias(
            "has_doubled"
        )
    )
    high_curiosity_cards = hint_sort_merge_join(
        profiles.filter(F.col("icb_score") > thresholds.curious_score)
    )
    cards = doubling_flags.filter("has_doubled").join(
        high_curiosity_cards, "card_code", "left_semi"
    )
    return cards.select("card_code", F.lit("accelerating").alias("signal"))


def _detect_behaviour_changes(
    tickets: DataFrame, thresholds: SignalThresholds
) -> DataFrame:
    """Compare tickets with the card's purchase history and return the earliest trigger per card and signal."""
    blocks = Blocks.measure(tickets, "card_code", "ticket_date", "ticket_no")
    sum_cols = ["n_tickets", "n_online", "sales", "discount"]
    ticket_history = blocks.with_preceding(
        tickets.withColumn("n_tickets", F.lit(1)), sum_cols, lasts=["ticket_date"]
    )

    n_prior_tickets = F.col("n_tickets_before")
    is_full_price = (F.col("sales") > 0) & (F.col("discount") == 0)
    # Round so that summation order cannot change the outcome for a rate exactly at the threshold.
    discount_rate = F.round(F.try_divide("discount_before", "sales_before"), 9)
    conditions: Mapping[str, Column] = {
        "first_online": (F.col("n_online") > 0)
        & (n_prior_tickets > 0)
        & (F.col("n_online_before") == 0),
        "full_price": is_full_price & (discount_rate > thresholds.bargain_rate),
        "second_purchase": (n_prior_tickets == 1)
        & (F.date_diff("ticket_date", "ticket_date_before") <= thresholds.return_days),
    }
    signals = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    ticket = F.struct(F.col("ticket_date").alias("signal_date"), "ticket_id")
    grouped_signals = ticket_history.withColumn("signal", F.explode(signals)).groupBy(
        "card_code", "signal"
    )
    return grouped_signals.agg(
        F.min_by(ticket, n_prior_tickets).alias("ticket")
    ).select("card_code", "signal", "ticket.*")
