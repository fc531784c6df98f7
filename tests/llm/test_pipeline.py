"""Tests for the corpus pipeline: each stage feeds the next, and hot keys are spread across partitions."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import spark_settings
from tillwise.llm.documents import look_up
from tillwise.sources.storage import read_report
from tillwise.sources.tables import read_table, write_table

SCHEMA = "doc_id long, text string, source string, n_chars long"
POSITION_COLUMNS = ("sequence_id", "offset", "doc_id")


def test_each_stage_consumes_previous_stage_output(spark, plain_ids, tmp_path):
    passage = generate_text(80, 20)
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, generate_text(200, 10)) for n in range(20, 40)]
        + [(40, generate_text(200, 10).replace("a", "A"))]
    )
    rows += [
        (50, "again and " * 100),
        *(
            (n, f"{generate_text(99, n)} {passage} {generate_text(99, 2 * n)}")
            for n in (60, 61)
        ),
    ]
    docs_df = table(spark, [(*row, None, len(row[1] or "")) for row in rows], SCHEMA)
    write_table(docs_df, tmp_path, "documents")
    packed_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    filtered_df, deduped_df, span_deduped_df, mixed_df, _ = (
        read_table(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == span_deduped_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )

    assert {row[0] for row in rows} - {row.doc_id for row in filtered_df.collect()} == {
        1,
        2,
        3,
        4,
        5,
        6,
        50,
    }
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        -(2**63),
        7,
        8,
        8,
        20,
        60,
        61,
        2**62 + 1,
        None,
    ]
    assert collect_sorted_tuples(
        span_deduped_df.filter(F.col("text").contains(passage)), "doc_id"
    ) == [(60,)]
    assert collect_sorted_tuples(
        span_deduped_df.exceptAll(deduped_df).filter("n_chars = length(text)"), "doc_id"
    ) == [(61,)]

    copy_counts = Counter(collect_sorted_tuples(mixed_df, "doc_id", "text"))
    assert (
        copy_counts.keys()
        == set(collect_sorted_tuples(span_deduped_df, "doc_id", "text"))
        and max(copy_counts.values()) <= 2
    )
    n_tokens = sum(
        n_copies * (len(plain_ids(text)) + 1)
        for (_, text), n_copies in copy_counts.items()
    )
    assert packed_df.agg(F.sum("length")).first()[0] == n_tokens
    assert (
        read_report(spark, tmp_path / "out", "corpus_pipeline")["source_mixing"]
        == copy_counts.total()
    )


def test_packing_separates_duplicates_and_interleaves_sources(spark, tmp_path):
    rows = [(n, generate_text(60, n), "ab"[n // 200], 0) for n in range(400)] * 2
    positions, reversed_input_positions = (
        collect_sorted_tuples(
            corpus_pipeline.pack_sequences(
                spark, table(spark, input_rows, SCHEMA), tmp_path
            ).filter("start = 0"),
            *POSITION_COLUMNS,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert positions == reversed_input_positions and Counter(
        doc_id for *_, doc_id in positions
    ) == Counter(row[0] for row in rows)
    assert len(
        {(sequence_id, doc_id) for sequence_id, _, doc_id in positions}
    ) >= 0.98 * len(rows)
    assert 80 <= sum(doc_id < 200 for *_, doc_id in positions[:200]) <= 120


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_table(table(spark, [], SCHEMA), tmp_path, "documents")
    assert corpus_pipeline.run(spark, tmp_path).collect() == []


def test_look_up_spreads_skewed_join_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("value")
    )
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, settings):
        joined_rows = (
            look_up(skewed_df, lookup_df, "key", "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 30_000 and all(
        row.value == (2 * row.key if row.key < 20_000 else None) for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 30_000 / 12
