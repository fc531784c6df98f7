"""Token counting with a persistent cache to avoid re-encoding a text with the same tokenizer."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.documents import doc_id, look_up, row_no, text
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.tasks import Batches, slice_batches, map_batches
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.operators.bounded import (
    is_small,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.sources.storage import Location, exists
from tillwise.sources.tables import staged, get_table_path

CACHE_TABLE = "token_count_cache"
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"

_COUNTS_SCHEMA = pa.schema({"digest": pa.binary(), "n_tokens": pa.int64()})


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: Location,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, with ``from_cache`` set for cache hits.

    The cache is a table in ``cache_dir``, keyed by the SHA-256 of the normalised text and partitioned by tokenizer
    version. Cache misses are deduplicated and encoded, and their counts are appended. An interrupted run leaves only
    valid entries, and entries written by multiple runs are deduplicated on read.

    Hashing and counting use exactly the same text: nulls become empty strings, malformed bytes become U+FFFD, and
    ``normalise`` is applied if given. Long texts are not truncated. Duplicate rows and rows with null ids are preserved.
    """
    spark = docs.sparkSession
    path = get_table_path(cache_dir, CACHE_TABLE)
    normalised = docs.select(
        doc_id(), (normalise(text()) if normalise else text()).alias("text")
    )
    content = F.make_valid_utf8(text()).cast("binary")
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    keyed_rows = KeyedRows.of(normalised).rows.select(
        "document.*", "place", "repeat_no"
    )
    texts = keyed_rows.select(
        "doc_id", "place", "repeat_no", digest, content.alias("text")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = staged(
        texts.select("doc_id", "place", "digest", n_bytes, row_no()), "digests"
    )

    unique_digests = doc_digests.groupBy("digest").agg(F.min("place").alias("place"))
    cache_lookup = staged(
        unique_digests.join(
            _read_cached_counts(spark, path, tokenizer), "digest", "left"
        ),
        "known-counts",
    )
    misses = cache_lookup.filter(F.col("n_tokens").isNull()).select("digest", "place")
    counts = cache_lookup.filter(F.col("n_tokens").isNotNull()).select(
        "digest", "n_tokens", F.lit(True).alias("from_cache")
    )
    if not misses.isEmpty():
        new_counts = staged(
            _encode_cache_misses(texts.filter("repeat_no = 0"), misses, tokenizer),
            "new-counts",
        )
        new_counts.withColumn("tokenizer", F.lit(tokenizer.version)).write.parquet(
            path, "append", "tokenizer"
        )
        counts = counts.unionByName(new_counts.withColumn("from_cache", F.lit(False)))
    return look_up(doc_digests, counts, "digest", spread_by="row_no").select(
        "doc_id", "n_bytes", "n_tokens", "from_cache"
    )


def _read_cached_counts(
    spark: SparkSession, path: str, tokenizer: TokenizerFile
) -> DataFrame:
    reader = spark.read.schema(CACHE_SCHEMA)
    cache = (
        reader.parquet(path)
        if exists(spark, path)
        else create_small_dataframe(spark, [], CACHE_SCHEMA)
    )
    entries = cache.filter(F.col("tokenizer") == tokenizer.version)
    return hint_sort_merge_join(
        entries.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )


def _encode_cache_misses(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Return the token count for each cache miss.

    Joining on the id as well as the digest avoids skew from heavily duplicated texts. A small set of misses is
    broadcast so that the join does not shuffle the texts.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            n_tokens = [len(ids) for ids in tokenizer.encode(batch["text"].to_pylist())]
            yield pa.record_batch([batch["digest"], n_tokens], schema=_COUNTS_SCHEMA)

    hinted_misses = (
        F.broadcast(misses) if is_small(misses) else hint_sort_merge_join(misses)
    )
    uncached_texts = texts.join(
        hinted_misses, misses.columns, "left_semi"
    ).dropDuplicates(misses.columns)
    return map_batches(
        uncached_texts.select("digest", "text"), count_batch_tokens, _COUNTS_SCHEMA
    )
