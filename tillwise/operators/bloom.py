"""A Bloom filter column expression for pre-filtering semi-join rows before an aggregation or shuffle.

Spark only injects a runtime Bloom filter for a selective predicate on a plain scan, not for computed keys.
All bits for a key fall in one 64-bit word, so the filter is built with a regular aggregation and probed in one lookup.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
HASHES_PER_KEY = 5
# Caps the filter sent to the executors at 8 MB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 1 << 20


def bloom_might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Return a predicate that is true for every ``key_col`` value in ``keys_df``, with about 1% false positives.

    ``keys_df`` is read twice and should be materialised. ``key_col`` must have the same type on both sides.
    """
    n_words = min(math.ceil(max(keys_df.count(), 1) * BITS_PER_KEY / 64), MAX_WORDS)
    key_hash = F.xxhash64(key_col)
    word_idx = (F.shiftrightunsigned(key_hash, 6 * HASHES_PER_KEY) % n_words).cast(
        "int"
    )
    mask = F.lit(0).cast("long")
    for i in range(HASHES_PER_KEY):
        bit = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    empty_words = keys_df.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        empty_words.union(keys_df.select(word_idx, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bit_array = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bit_array, word_idx).bitwiseAND(mask) == mask
