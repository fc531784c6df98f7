"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame functions.

The mix is a sequence of shards, each made of fixed-size blocks of words. Each block is allocated to the source with
the highest quotient ``target / (2 * blocks so far + 1)``. This gives every shard integer quotas and keeps every
prefix of the shard sequence as close to the weights as whole blocks allow.

A seed determines which words fill the quotas. Each source's documents are shuffled, and the shards read consecutive
blocks from a random starting block, wrapping around at the end. No word repeats until its source is exhausted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import DataError, SettingsError
from tillwise.functions.columns import lookup, zero_if_null
from tillwise.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_id,
    key_columns,
    row_no,
    text,
)
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.ordering import with_running_total
from tillwise.operators.bounded import is_small, hint_sort_merge_join
from tillwise.sources.tables import staged

MAX_SOURCES = 100_000
CELLS_PER_QUOTA = 32
MIN_BLOCKS_PER_SOURCE = 20


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each source at most ``max_epochs`` times.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin. If given, ``named_weights``
    takes precedence, and sources missing from it are excluded.

    The block size is ``block_words``, reduced if the smallest target would get fewer than ``MIN_BLOCKS_PER_SOURCE``
    blocks. The number of blocks per shard then increases to preserve the shard size.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    named_weights: Mapping[str, float] | None = None
    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 64
    blocks_per_shard: int = 65_536
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            float(weight) for weight in (self.named_weights or {}).values()
        ] or self.weights
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.volume)
        ):
            raise SettingsError("weights and volume must be finite and not negative")
        if min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1:
            raise SettingsError(
                "max_epochs, block_words and blocks_per_shard must be at least 1"
            )


DEFAULT_MIX_CONFIG = MixConfig()


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. All sizes are word counts.

    - ``documents``: one row per input row, with its ``doc_id``, ``source`` and ``size``, its source's ``source_size``
      and ``target``, and the number of words sampled from it, including repeats (``taken``).
    - ``quotas``: ``n_blocks`` per ``shard`` and ``source``, omitting zero quotas.
    - ``pieces``: the contents of each ``shard``, as spans of ``n_words`` starting at ``first_word`` of a ``doc_id``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> MixPlan:
    """Plan which words to sample from ``docs``, which must have a ``source``. Text is read once and never shuffled.

    Targets are capped at ``max_epochs``, and the excess is redistributed to the other sources by weight. Quotient ties
    are broken by source order. The result is deterministic for the same rows and seed.

    A null source is treated as a regular source. Null and blank texts have size 0 and are never sampled; a long text
    may span shards. Duplicate rows and null ids count as separate documents. Exceeding ``MAX_SOURCES`` is an error.
    """
    size = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    source = F.col("source").cast("string").alias("source")
    doc_sizes = staged(
        docs.select(doc_id(), *key_columns(), source, size, row_no()), "sizes"
    )
    sources = _compute_source_targets(doc_sizes, config)
    config = _adjust_block_size(config, sources)
    quotas = staged(_apportion_blocks(sources, config), "quotas")

    enriched = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    hashed = enriched.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(config.seed), *DOC_KEY_COLUMNS)
    )
    # row_no only breaks ties between otherwise identical rows, so it cannot affect the result.
    doc_offsets = with_running_total(
        hashed,
        ("source_no", "draw", *DOC_KEY_COLUMNS, "row_no"),
        "size",
        "words_before",
    )
    pieces = staged(
        _select_blocks(
            doc_offsets, quotas.join(F.broadcast(sources), "source_no"), config
        ),
        "pieces",
    )

    sampled = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = enriched.join(
        hint_sort_merge_join(sampled), "row_no", "left"
    ).withColumn("taken", zero_if_null("taken"))
    return MixPlan(
        documents.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            *DOC_KEY_COLUMNS,
        ),
        quotas.join(F.broadcast(sources), "source_no").select(
            "shard", F.col("name").alias("source"), "n_blocks"
        ),
        pieces.drop("row_no"),
    )


def mix_documents(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` samples it (possibly zero).

    Texts are never split: partial documents at a source's first and last block are rounded to whole copies.
    """
    copies = F.floor(F.try_divide("taken", "size") + 0.5)
    copy_counts = (
        plan_mix(docs, config)
        .documents.groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sum(copies).alias("n_copies"), F.count("*").alias("n_rows"))
        .filter("n_copies > 0")
    )
    # Distribute the copies evenly across rows with the same id and text.
    copies_per_row = F.floor(
        (F.col("n_copies") + F.col("n_rows") - 1 - F.col("repeat_no")) / F.col("n_rows")
    )
    return (
        KeyedRows.of(docs)
        .joined(copy_counts)
        .numbered()
        .withColumn("own_copies", copies_per_row.cast("int"))
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("own_copies"))))
        .select("document.*")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count. A size check makes the table safe to rank in one task and broadcast.

    Uses water-filling. In order of cap-to-weight ratio, each source gives a candidate level (words per unit of weight):
    the budget left after capping all earlier sources, divided by the remaining weight. The final level is the maximum.
    """
    totals = staged(
        doc_sizes.groupBy(F.col("source").alias("name")).agg(
            F.sum("size").alias("source_size")
        ),
        "sources",
    )
    if not is_small(totals, MAX_SOURCES):
        raise DataError(f"cannot mix more than {MAX_SOURCES} sources")
    global_window = Window.partitionBy()
    name_window = Window.orderBy(F.col("name").asc_nulls_last())
    cap_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    budget = F.sum("source_size").over(global_window) * config.volume
    preceding_caps = zero_if_null(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    sources = (
        totals.withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn(
            "source_start",
            F.sum("source_size").over(name_window) - F.col("source_size"),
        )
        .withColumns(
            {
                "weight": _source_weight(config),
                "cap": F.col("source_size") * config.max_epochs,
            }
        )
        .withColumn(
            "level",
            F.when(
                F.col("weight") > 0,
                F.try_divide(budget - preceding_caps, remaining_weight),
            ),
        )
        .withColumn(
            "target",
            F.least(
                "cap",
                F.col("weight") * zero_if_null(F.max("level").over(global_window)),
            ),
        )
        .withColumn(
            "share",
            zero_if_null(F.try_divide("target", F.sum("target").over(global_window))),
        )
    )
    return staged(
        sources.select(
            "name", "source_no", "source_start", "source_size", "target", "share"
        ),
        "targets",
    )


def _adjust_block_size(config: MixConfig, sources: DataFrame) -> MixConfig:
    min_target = sources.filter("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = min(
        max(math.floor(min_target / MIN_BLOCKS_PER_SOURCE), 1), config.block_words
    )
    shard_words = config.block_words * config.blocks_per_shard
    return replace(
        config, block_words=block_words, blocks_per_shard=shard_words // block_words
    )


def _source_weight(config: MixConfig) -> Column:
    if config.named_weights:
        return zero_if_null(
            lookup(
                {name: float(weight) for name, weight in config.named_weights.items()},
                "name",
            )
        )
    return F.get(
        F.lit([float(weight) for weight in config.weights]),
        F.col("source_no") % len(config.weights),
    )


def _apportion_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``first_block`` and ``n_blocks`` for each ``shard`` and ``source_no``.

    The cumulative block total at each shard's end is apportioned independently. Allocations never shrink as the total
    grows, so a quota is the difference between consecutive allocations. Rounding shifts each of ``n`` sources by at
    most half a block, so blocks allocated at ``total - n / 2`` are guaranteed, and only the few candidates up to
    ``total + n / 2`` need ranking.
    """
    active_sources = sources.filter("target > 0").select("source_no", "target", "share")
    n_sources, n_words = active_sources.agg(
        F.count("*"), zero_if_null(F.sum("target"))
    ).first()
    n_blocks = math.floor(round(n_words) / config.block_words + 0.5)
    margin = n_sources / 2 + 1
    n_shards = math.ceil(n_blocks / config.blocks_per_shard)

    def allocate_blocks(total_blocks: Column) -> Column:
        return F.greatest(F.floor(F.col("share") * total_blocks + 0.5), F.lit(0))

    cumulative_blocks = F.least(
        (F.col("shard") + 1) * config.blocks_per_shard, F.lit(n_blocks)
    )
    sources_array = active_sources.agg(
        F.collect_list(F.struct(*active_sources.columns))
    ).scalar()
    candidates = (
        sources.sparkSession.range(n_shards)
        .select(F.col("id").alias("shard"), sources_array.alias("parties"))
        .select("shard", F.inline("parties"))
        .withColumn("certain", allocate_blocks(cumulative_blocks - margin))
        .withColumn(
            "seat",
            F.explode(
                F.sequence("certain", allocate_blocks(cumulative_blocks + margin))
            ),
        )
    )
    window = Window.partitionBy("shard")
    n_remaining = cumulative_blocks - F.sum(
        F.when(F.col("seat") == F.col("certain"), F.col("certain"))
    ).over(window)
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    totals = (
        candidates.withColumn(
            "won",
            F.row_number().over(window.orderBy(quotient.desc(), "source_no"))
            <= n_remaining,
        )
        .groupBy("shard", "source_no")
        .agg((F.max("certain") + F.count_if("won")).alias("end_block"))
    )
    offsets = totals.select(
        (F.col("shard") + 1).alias("shard"),
        "source_no",
        F.col("end_block").alias("first_block"),
    )
    return (
        totals.join(hint_sort_merge_join(offsets), ["shard", "source_no"], "left")
        .withColumn("first_block", zero_if_null("first_block"))
        .select(
            "shard",
            "source_no",
            "first_block",
            (F.col("end_block") - F.col("first_block")).alias("n_blocks"),
        )
        .filter("n_blocks > 0")
    )


def _select_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect document spans with quota spans, both measured in words from the source's random starting block.

    The range join uses bins sized to a fraction of each source's quota, so large sources do not cause skew.
    """
    bin_size = (
        F.ceil(F.col("share") * config.blocks_per_shard / CELLS_PER_QUOTA)
        * config.block_words
    )

    def explode_bins(start_col: str, end_col: str) -> Column:
        return F.explode(
            F.sequence(
                F.floor(F.col(start_col) / bin_size),
                F.floor((F.col(end_col) - 1) / bin_size),
            )
        )

    quota_end = (F.col("first_block") + F.col("n_blocks")) * config.block_words
    quota_spans = (
        quotas.withColumn("quota_start", F.col("first_block") * config.block_words)
        .withColumn(
            "quota_end", F.least(quota_end, F.col("source_size") * config.max_epochs)
        )
        .filter("quota_start < quota_end")
        .select(
            "shard",
            "source_no",
            "quota_start",
            "quota_end",
            explode_bins("quota_start", "quota_end").alias("cell"),
        )
    )
    n_blocks = F.ceil(F.col("source_size") / config.block_words)
    origin = (
        F.col("source_start")
        + F.pmod(F.xxhash64(F.lit(config.seed), "source"), n_blocks)
        * config.block_words
    )
    document_spans = (
        doc_offsets.filter("target > 0")
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs))))
        .withColumn(
            "start",
            F.col("words_before") - origin + F.col("lap") * F.col("source_size"),
        )
        .withColumn("end", F.col("start") + F.col("size"))
        .filter(
            (F.col("end") > 0)
            & (F.col("start") < F.col("source_size") * config.max_epochs)
        )
        .withColumn("cell", explode_bins("start", "end"))
    )
    overlap_start = F.greatest("start", "quota_start")
    overlap_end = F.least("end", "quota_end")
    return (
        document_spans.join(hint_sort_merge_join(quota_spans), ["source_no", "cell"])
        .filter(
            (overlap_start < overlap_end)
            & (F.floor(overlap_start / bin_size) == F.col("cell"))
        )
        .withColumns(
            {
                "first_word": overlap_start - F.col("start"),
                "n_words": overlap_end - overlap_start,
            }
        )
        .select("shard", "source", "doc_id", "first_word", "n_words", "row_no")
    )
