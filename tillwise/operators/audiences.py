"""Monthly audience bitmaps: the cards with a purchase in each product family, product range or channel.

Audience names have the form ``axe=FRAGRANCE``, and ``all`` contains every card with a purchase. Bitmaps are merged by
union, so duplicate or overlapping loads are safe, and a period is the union of its months. As in ``card_sets``, set
operations run per block; card codes are looked up only for the final selection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import SettingsError
from tillwise.functions.columns import zero_if_null, percent, named_struct, sum_where
from tillwise.operators.bounded import collect_at_most
from tillwise.operators.card_sets import BLOCK_BITS
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.totals import MONTH_COLUMN

ALL_BUYERS_AUDIENCE = "all"
DIMENSIONS = ("axe", "market", "channel")
# Limits fan-out: each bitmap is replicated once for every audience it is compared with.
MAX_COMPARED_AUDIENCES = 500


def build_memberships(lines: DataFrame) -> DataFrame:
    """Return one row per card, month and ``audience`` from the cleaned lines. Null dimension values are skipped."""
    audiences = F.array(
        F.lit(ALL_BUYERS_AUDIENCE),
        *(F.concat(F.lit(f"{name}="), name) for name in DIMENSIONS),
    )
    month = F.trunc("transaction_date", "month").alias(MONTH_COLUMN)
    return (
        filter_lines_with_card(lines)
        .select("card_code", month, F.explode(audiences).alias("audience"))
        .dropna()
        .distinct()
    )


def build_audience_bitmaps(memberships: DataFrame) -> DataFrame:
    """Aggregate ``build_memberships`` rows with a ``card_no`` into a ``cards`` bitmap per month, audience and block."""
    by_block = memberships.groupBy(
        MONTH_COLUMN, "audience", F.bitmap_bucket_number("card_no").alias("block")
    )
    return by_block.agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("card_no")).alias("cards")
    )


def compute_audience_overlaps(
    bitmaps: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute the sizes and intersection size of each ordered pair of distinct audiences in ``dimensions``.

    ``lift`` is how many times more likely a card in the first audience is to be in the second, relative to all buyers.
    """
    _validate_dimensions(dimensions)
    audience = F.col("audience")
    selected = bitmaps.filter(F.substring_index(audience, "=", 1).isin(*dimensions))
    names = [
        name
        for (name,) in collect_at_most(
            selected.select(audience).distinct(), MAX_COMPARED_AUDIENCES
        )
    ]
    other_audience = F.explode(
        F.array_remove(F.lit(names).cast("array<string>"), audience)
    )
    exploded = (
        _union_bitmaps(selected)
        .withColumn("other", other_audience)
        .withColumn("is_first", audience < F.col("other"))
    )

    counts = {
        "n_first": sum_where(F.col("is_first"), F.bitmap_count("cards")),
        "n_second": sum_where(~F.col("is_first"), F.bitmap_count("cards")),
        "shared_cards": F.when(
            F.count("*") == 2, F.bitmap_count(F.bitmap_and_agg("cards"))
        ).otherwise(0),
    }
    pairs = (
        exploded.groupBy(
            "block",
            F.least(audience, "other").alias("first"),
            F.greatest(audience, "other").alias("second"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("first", "second")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )

    def build_pair_struct(left: str, right: str) -> Column:
        sizes = {"n_cards": F.col(f"n_{left}"), "other_cards": F.col(f"n_{right}")}
        return named_struct(audience=F.col(left), other_audience=F.col(right), **sizes)

    n_buyers = (
        _union_bitmaps(bitmaps.filter(audience == ALL_BUYERS_AUDIENCE))
        .agg(F.sum(F.bitmap_count("cards")))
        .scalar()
    )
    return (
        pairs.select(
            F.inline(
                F.array(
                    build_pair_struct("first", "second"),
                    build_pair_struct("second", "first"),
                )
            ),
            "shared_cards",
        )
        .withColumn("shared_pct", percent("shared_cards", "n_cards"))
        .withColumn(
            "lift", F.try_divide("shared_pct", percent("other_cards", n_buyers))
        )
    )


def select_audience_cards(
    bitmaps: DataFrame,
    all_of: Sequence[str],
    any_of: Sequence[str],
    none_of: Sequence[str],
) -> DataFrame:
    """Return the ``card_no`` of buyers in every ``all_of``, at least one ``any_of`` and no ``none_of`` audience.

    An empty list applies no filter. An audience with no members is treated as an empty set, not an error.
    """
    for name in {*all_of, *any_of, *none_of} - {ALL_BUYERS_AUDIENCE}:
        dimension, _, value = name.partition("=")
        if not value:
            raise SettingsError(
                f"an audience is named like axe=FRAGRANCE, not {name!r}"
            )
        _validate_dimensions([dimension])
    required = {ALL_BUYERS_AUDIENCE, *all_of}
    is_excluded = F.col("audience").isin(*none_of)
    # The union of ``any_of`` is a subset of ``all``, so it can replace ``all`` as one of the required sets.
    alternatives = bitmaps.filter(
        F.col("audience").isin(*(any_of or [ALL_BUYERS_AUDIENCE]))
    ).withColumn("audience", F.lit(ALL_BUYERS_AUDIENCE))
    excluded = bitmaps.filter(is_excluded).withColumn(
        "audience", F.lit(None).cast("string")
    )
    operands = _union_bitmaps(
        bitmaps.filter(F.col("audience").isin(*required - {ALL_BUYERS_AUDIENCE}))
        .union(alternatives)
        .union(excluded)
    )

    is_required = F.col("audience").isNotNull()
    blocks = operands.groupBy("block").agg(
        F.count("audience").alias("n_required"),
        F.bitmap_and_agg(F.when(is_required, F.col("cards"))).alias("wanted"),
        F.bitmap_or_agg(F.when(~is_required, F.col("cards"))).alias("barred"),
    )
    return _subtract_bitmaps(blocks.filter(F.col("n_required") == len(required)))


def _union_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Union bitmaps across months and loads into one per audience and block."""
    return bitmaps.groupBy("audience", "block").agg(
        F.bitmap_or_agg("cards").alias("cards")
    )


def _subtract_bitmaps(blocks: DataFrame) -> DataFrame:
    """Return the cards in ``wanted`` but not in ``barred``. Works byte by byte, as Spark has no bitmap difference."""

    def get_byte(bitmap_col: str, index: Column) -> Column:
        return zero_if_null(
            F.conv(F.hex(F.substring(bitmap_col, index + 1, 1)), 16, 10).cast("int")
        )

    byte_indices = F.sequence(F.lit(0), F.lit(BLOCK_BITS // 8 - 1))
    diff = F.transform(
        byte_indices,
        lambda i: get_byte("wanted", i).bitwiseAND(
            F.bitwise_not(get_byte("barred", i))
        ),
    )
    return (
        blocks.select("block", F.posexplode(diff).alias("byte_no", "byte"))
        .filter(F.col("byte") != 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .filter(F.bit_get("byte", "bit") == 1)
        .select(
            (
                (F.col("block") - 1) * BLOCK_BITS
                + 8 * F.col("byte_no")
                + F.col("bit")
                + 1
            ).alias("card_no")
        )
    )


def _validate_dimensions(names: Sequence[str]) -> None:
    if unknown := sorted(set(names).difference(DIMENSIONS)):
        raise SettingsError(
            f"audiences go by {', '.join(DIMENSIONS)}, not by {', '.join(unknown)}"
        )
