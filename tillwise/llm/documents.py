"""Shared definitions for corpus operators: word splitting, document keys and ordering, and skew-tolerant joins.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Documents are ordered by
id, nulls last; different texts with the same id are ordered by hash, so results never depend on input row order.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.bounded import hint_sort_merge_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_REGEX = re.compile(WORD_PATTERN)

DOC_KEY_COLUMNS = ("place", "variant")
NULL_ID_SORT_KEY = 2**63 - 1


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty and replacing malformed bytes with U+FFFD."""
    return F.make_valid_utf8(text()).cast("binary").alias("text")


def key_columns() -> tuple[Column, Column]:
    """Return the two non-null ``DOC_KEY_COLUMNS`` that identify and order documents."""
    return F.coalesce(doc_id(), F.lit(NULL_ID_SORT_KEY)).alias("place"), F.xxhash64(
        doc_id(), text()
    ).alias("variant")


def row_no() -> Column:
    """Return an id that is unique even across duplicate rows. It is stable only after the rows are materialised."""
    return F.monotonically_increasing_id().alias("row_no")


def look_up(
    rows: DataFrame, lookup_table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, using salting to handle skewed keys in ``rows``.

    Rows are salted by ``spread_by``. Each lookup row is replicated only for the salts that occur with its key, so a
    hot key is spread over all partitions and a rare key adds no overhead. ``rows`` is read twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_lookup = (
        salted_rows.select(key, "salt")
        .distinct()
        .join(hint_sort_merge_join(lookup_table), key)
    )
    return salted_rows.join(
        hint_sort_merge_join(salted_lookup), [key, "salt"], "left"
    ).drop("salt")
