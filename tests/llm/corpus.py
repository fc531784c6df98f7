"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.bounded import create_small_dataframe

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "place variant salt document measures result kept n_words fingerprint first root spans rank start end size shard"
    " digest n_tokens ids score toxic taken target name row_no n_copies col vector part host page template repeat_no"
    " rows_before other_values position one count"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of random words that rarely repeat."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, with extra columns named like the operators' own columns."""
    df = create_small_dataframe(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples, sorted for a deterministic order."""
    return in_order(tuple(row) for row in df.select(*columns).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


EDGE_CASE_DOCUMENTS = [
    (-(2**63), generate_text(60, 1)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Two WORDS"),
    (6, "Ünï cödé 😀 <|endoftext|>  \n\n İß #*$\x1f\x85"),
    (7, generate_text(80, 2)),
    (7, generate_text(80, 2)),
    (8, generate_text(70, 3)),
    (8, generate_text(70, 4)),
    (2**62 + 1, generate_text(30_000, 5)),
    (None, generate_text(90, 6)),
    (None, None),
]
