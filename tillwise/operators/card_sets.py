"""Monthly buyer bitmaps for computing exact overlaps without reading transaction lines or card codes.

Cards are assigned dense integer ids, and each month's bitmap is split into blocks of 32,768 bits. All set operations
run per block, so they are distributed across the cluster and cost one bit per card per pair of months.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, percent, sum_where
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.totals import MONTH_COLUMN

# Size of a Spark bitmap, and the target average number of cards hashed into each one.
BLOCK_BITS = 32_768
CARDS_PER_SHARD = 32_000


def active_months(lines: DataFrame) -> DataFrame:
    """Return each card with the sorted ``months`` in which it has a cleaned transaction line."""
    months = F.sort_array(F.collect_set(F.trunc("transaction_date", "month")))
    return (
        filter_lines_with_card(lines).groupBy("card_code").agg(months.alias("months"))
    )


def numbered(cards: DataFrame, n_cards: int) -> DataFrame:
    """Add ``card_no``, a nearly dense, 1-based surrogate key, without a global sort.

    Cards are hashed into shards slightly smaller than a block and numbered within each shard. A shard that exceeds the
    block size continues in its own overflow block.
    """
    n_shards = max(math.ceil(n_cards / CARDS_PER_SHARD), 1)
    return (
        cards.withColumn("shard", F.pmod(F.xxhash64("card_code"), F.lit(n_shards)))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("shard").orderBy("card_code")) - 1,
        )
        .withColumn(
            "block", F.floor(F.col("place") / BLOCK_BITS) * n_shards + F.col("shard")
        )
        .select(
            *cards.columns,
            (F.col("block") * BLOCK_BITS + F.col("place") % BLOCK_BITS + 1).alias(
                "card_no"
            ),
        )
    )


def build_monthly_bitmaps(cards: DataFrame) -> DataFrame:
    """Build ``active`` and ``newcomers`` bitmaps per month and block from ``active_months`` rows with a ``card_no``."""
    bit = F.bitmap_bit_position("card_no")
    first_month_bit = F.when(F.col("month_no") == 0, bit)
    return (
        cards.select("card_no", F.posexplode("months").alias("month_no", MONTH_COLUMN))
        .groupBy(MONTH_COLUMN, F.bitmap_bucket_number("card_no").alias("block"))
        .agg(
            F.bitmap_construct_agg(bit).alias("active"),
            F.bitmap_construct_agg(first_month_bit).alias("newcomers"),
        )
    )


def retention(bitmaps: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute active card counts, overlap and retention for each chronological pair of ``months`` in ``bitmaps``.

    ``period_cards`` counts the cards active at any point from ``from_month`` to ``to_month`` inclusive.
    ``new_retained`` counts the cards that are new in ``from_month`` and active in ``to_month``.
    """
    all_months = F.lit(list(months)).cast("array<date>")
    row_month = F.col(MONTH_COLUMN)
    from_df = bitmaps.withColumn(
        "to_month", F.explode(F.filter(all_months, lambda month: month >= row_month))
    )
    to_df = bitmaps.withColumn(
        "from_month", F.explode(F.filter(all_months, lambda month: month <= row_month))
    )
    exploded = from_df.withColumns(
        {"from_month": row_month, "is_first": F.lit(True)}
    ).unionByName(to_df.withColumns({"to_month": row_month, "is_first": F.lit(False)}))

    is_first = F.col("is_first")
    has_both_months = F.count("*") == 2
    cohort = F.when(is_first, F.col("newcomers")).otherwise(F.col("active"))
    counts = {
        "from_cards": sum_where(is_first, F.bitmap_count("active")),
        "to_cards": sum_where(~is_first, F.bitmap_count("active")),
        "shared_cards": F.when(
            has_both_months, F.bitmap_count(F.bitmap_and_agg("active"))
        ),
        "new_cards": sum_where(is_first, F.bitmap_count("newcomers")),
        "new_retained": F.when(
            has_both_months, F.bitmap_count(F.bitmap_and_agg(cohort))
        ),
    }
    to_month_bitmap = F.bitmap_or_agg(F.when(~is_first, F.col("active"))).alias(
        "second_set"
    )
    cumulative_window = Window.partitionBy("block", "from_month").orderBy("to_month")
    blocks = (
        exploded.groupBy("block", "from_month", "to_month")
        .agg(*(count.alias(name) for name, count in counts.items()), to_month_bitmap)
        .withColumn(
            "reached",
            F.bitmap_count(F.bitmap_or_agg("second_set").over(cumulative_window)),
        )
        .withColumn(
            "gained",
            F.col("reached") - zero_if_null(F.lag("reached").over(cumulative_window)),
        )
    )
    pairs = blocks.groupBy("from_month", "to_month").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in (*counts, "gained"))
    )
    return pairs.select(
        "from_month",
        "to_month",
        "from_cards",
        "to_cards",
        "shared_cards",
        percent("shared_cards", "from_cards").alias("retention_pct"),
        F.sum("gained")
        .over(Window.partitionBy("from_month").orderBy("to_month"))
        .alias("period_cards"),
        "new_cards",
        "new_retained",
    )
