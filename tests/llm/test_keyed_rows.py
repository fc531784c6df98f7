"""Test skew handling: a hot key covering a third of the corpus is spread across tasks without affecting results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table, collect_sorted_tuples
from tests.support import spark_settings
from tillwise.llm import keyed_rows
from tillwise.llm.documents import DOC_KEY_COLUMNS
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.line_dedup import remove_repeats
from tillwise.llm.mixing import MixConfig, mix_documents
from tillwise.llm.shards import build_ordered_shards
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_files import FileLayout, read_documents, write_token_files

SCHEMA = "doc_id long, text string, source string"
PASSAGE = generate_text(60, 1)
ROWS = [
    (0, f"{generate_text(9, 2)} {PASSAGE}", "a"),
    *((5, f"{generate_text(9, 3)} {PASSAGE} end", "cab"[n % 3]) for n in range(300)),
    *((None, None, "a") for _ in range(45)),
    *((5, generate_text(30, n), "b") for n in range(10, 30)),
    *((n, generate_text(30, n), "b") for n in [*range(100, 634), 100]),
]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(keyed_rows, "MIN_BLOCK_ROWS", 10)
    return table(spark, ROWS, SCHEMA)


def test_hot_keys_are_spread_across_partitions_and_numbered_contiguously(spark, docs):
    keyed = KeyedRows.of(docs)
    assert sorted(keyed.crowded.values()) == [45, 300]
    with spark_settings(
        spark,
        {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered_df = keyed.joined(
            keyed.rows.groupBy(*DOC_KEY_COLUMNS).count()
        ).numbered()
        rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({(row.variant, row.repeat_no) for row in rows}) == len(rows) == len(ROWS)
    assert all(0 <= row.repeat_no < row["count"] for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(ROWS) / 8


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        remove_repeats,
        lambda docs: mix_documents(docs, MixConfig(volume=1.1)),
    ],
    ids=["near_duplicates", "repeats", "mixing"],
)
def test_splitting_hot_keys_does_not_change_results(docs, monkeypatch, operator):
    split_result_df = operator(docs)
    monkeypatch.setattr(keyed_rows, "MIN_BLOCK_ROWS", len(ROWS))
    assert split_result_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(
        split_result_df, *docs.columns
    ) == collect_sorted_tuples(operator(docs), *docs.columns)


def test_shards_stay_bounded_and_ordered_under_skew(docs):
    rows = build_ordered_shards(docs, shard_bytes=20_000).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text)
    assert max(shard_sizes.values()) < 21_000
    assert [(row.doc_id,) for row in rows] == collect_sorted_tuples(docs, "doc_id")


def test_all_duplicate_rows_are_counted_and_written(
    spark, docs, tokenizer, plain_ids, tmp_path
):
    expected = Counter((doc_id, len(plain_ids(text))) for doc_id, text, _ in ROWS)
    assert (
        Counter(
            collect_sorted_tuples(
                count_tokens(docs, tokenizer, tmp_path), "doc_id", "n_tokens"
            )
        )
        == expected
    )

    write_token_files(
        docs, tokenizer, tmp_path / "files", FileLayout(shard_bytes=60_000)
    )
    written_rows = collect_sorted_tuples(
        read_documents(spark, tmp_path / "files"), "doc_id", "ids"
    )
    assert Counter(
        (doc_id, *np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in written_rows
    ) == Counter((doc_id, *plain_ids(text), 2) for doc_id, text, _ in ROWS)
