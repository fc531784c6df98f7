"""Partition a corpus into evenly sized shards, in sorted or shuffled order."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_id,
    look_up,
    text,
    text_bytes,
)
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.ordering import with_running_total
from tillwise.llm.tasks import ship_package
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.sources.tables import staged

SHARD_BYTES = 16 << 20
MAX_SHARDS = 200_000

_SORT_COLUMNS = (*DOC_KEY_COLUMNS, "repeat_no")
_BLOCK_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "rows_before"]


def build_ordered_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``shard``, ``doc_id`` and UTF-8 ``text`` for all documents in order, with one shard per partition.

    Shards are contiguous ranges of about ``shard_bytes`` of text, numbered from 0. The shard size is increased if
    needed to stay within ``MAX_SHARDS``. Boundaries are computed from exact sizes, so sharding is deterministic, and
    the rows of a heavily duplicated document can span several shards. Only the first key of each shard is broadcast,
    and the texts are shuffled once.
    """
    spark = docs.sparkSession
    rows = KeyedRows.of(docs.select(doc_id(), "text")).rows.select(
        "document.*", *_SORT_COLUMNS
    )
    sizes = staged(
        rows.select(
            *_SORT_COLUMNS, (F.octet_length(text()).cast("long") + 1).alias("size")
        ),
        "sizes",
    )
    shard_bytes = max(
        shard_bytes,
        math.ceil(sizes.agg(zero_if_null(F.sum("size"))).first()[0] / MAX_SHARDS),
    )
    boundary_keys = (
        with_running_total(sizes, _SORT_COLUMNS, "size", "before")
        .filter(F.pmod(-F.col("before"), F.lit(shard_bytes)) < F.col("size"))
        .select(*_SORT_COLUMNS)
        .toArrow()
    )
    bounds = spark.sparkContext.broadcast(
        np.unique(_to_sort_keys(*boundary_keys.columns))
    )

    @F.arrow_udf("int")
    def assign_shard(
        place: pa.Array, variant: pa.Array, repeat_no: pa.Array
    ) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds.value, _to_sort_keys(place, variant, repeat_no), "right"
            )
            - 1,
            pa.int32(),
        )

    ship_package(spark)
    return (
        rows.select(
            "doc_id",
            text_bytes(),
            *DOC_KEY_COLUMNS,
            assign_shard(*_SORT_COLUMNS).alias("shard"),
        )
        .repartitionById(max(len(bounds.value), 1), "shard")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .select("shard", "doc_id", "text")
    )


def build_shuffled_shards(docs: DataFrame, shard_bytes: int, seed: int) -> DataFrame:
    """Build shards like ``build_ordered_shards``, but in a random order determined by ``seed``.

    Each copy of a document is placed independently. The order is stratified by ``source``: every shard gets an equal
    share of each source's words, to within that source's longest document, and the same holds for ranges within a
    shard. Null is treated as its own source. If the column is missing, all documents share one source. A blank text
    counts as one word. The order is computed from sizes alone, and each text is copied only to its own shards.
    """
    source = F.col("source") if "source" in docs.columns else F.lit(None)
    documents = docs.select(
        doc_id(), "text", F.xxhash64(source.cast("string")).alias("source")
    )
    keyed = KeyedRows.of(documents)
    rows = keyed.rows.select("document.*", *_BLOCK_KEY_COLUMNS)
    n_words = F.greatest(F.regexp_count(text(), F.lit(WORD_PATTERN)), F.lit(1)).alias(
        "n_words"
    )
    copy_number = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("source")
    )
    sizes = rows.select(
        *_BLOCK_KEY_COLUMNS, "source", n_words, F.octet_length(text()).alias("n_bytes")
    )
    row_stats = staged(
        sizes.withColumn(
            "draw", F.xxhash64(F.lit(seed), *_BLOCK_KEY_COLUMNS, copy_number)
        ),
        "copies",
    )

    total_bytes = row_stats.agg(zero_if_null(F.sum(F.col("n_bytes") + 1))).first()[0]
    n_shards = min(max(math.ceil(total_bytes / shard_bytes), 1), MAX_SHARDS)
    # The optimizer drops constants from join keys but not from grouping keys, so a constant key would add a shuffle.
    join_keys = _BLOCK_KEY_COLUMNS if keyed.crowded else list(DOC_KEY_COLUMNS)
    return (
        rows.select(*join_keys, "doc_id", "text")
        .dropDuplicates(join_keys)
        .join(hint_sort_merge_join(_compute_interleave_positions(row_stats)), join_keys)
        .withColumn(
            "shard",
            F.least(F.floor(F.col("turn") * n_shards), F.lit(n_shards - 1)).cast("int"),
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("turn", "draw")
        .select("shard", "doc_id", text_bytes())
    )


def _compute_interleave_positions(row_stats: DataFrame) -> DataFrame:
    """Compute each row's position (``turn``, 0 to 1) as the fraction of its source's words before its midpoint.

    Sorting by this position applies the Sainte-Lague apportionment method to items of unequal size. Each source covers
    a contiguous range of the running total, so taking it modulo the source's word count only rotates the random order.
    """
    source_totals = row_stats.groupBy("source").agg(
        F.sum("n_words").alias("source_words")
    )
    with_totals = look_up(row_stats, source_totals, "source", spread_by="draw")
    with_offsets = with_running_total(
        with_totals, ("source", "draw", *_BLOCK_KEY_COLUMNS), "n_words", "words_before"
    )
    doubled_midpoint = F.pmod(
        2 * F.col("words_before") + F.col("n_words"), 2 * F.col("source_words")
    )
    return with_offsets.select(
        *_BLOCK_KEY_COLUMNS,
        "draw",
        (doubled_midpoint / (2 * F.col("source_words"))).alias("turn"),
    )


def _to_sort_keys(*columns: pa.Array) -> np.ndarray:
    return np.rec.fromarrays(
        [column.to_numpy() for column in columns], names=_SORT_COLUMNS
    )
