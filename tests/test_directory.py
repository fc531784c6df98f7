"""Tests for shuffle-free bucketed joins, bucket pruning and Bloom pre-filtering of semi-joins."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    spark_settings,
)
from tests.tables import (
    make_event,
    make_line,
    make_profile,
    make_spend_model,
    write_tables,
)
from tillwise.errors import DataError
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.migrations import count_migrated_card_purchases
from tillwise.plans.directory import look_up_directory, publish_card_directory
from tillwise.plans.migrations import look_up_card_history
from tillwise.sources.bucketed import read_bucketed, write_bucketed
from tillwise.sources.tables import staged


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return the data and published card directory paths, dropping the catalog tables to simulate a new session."""
    folder = tmp_path_factory.mktemp("directory")
    cards = [str(number) for number in range(1, 200)]
    write_tables(
        folder,
        card_profiles=[make_profile(card, monetary=float(card)) for card in cards],
        ticket_lines=[make_line(card, "t", "9/20/2025", 5) for card in cards[::2]],
        migration_log=[
            make_event(code, "2024-08-01", 1, 0, "upgrade")
            for card in cards
            for code in (card, f"{card}.0")
        ],
        **make_spend_model({0: 150.0, 1: 50.0}),
    )
    for _ in range(2):
        publish_card_directory(spark, folder, folder / "it's out")
    for table in spark.catalog.listTables(pattern="tillwise_directory_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return folder, folder / "it's out"


def test_directory_joins_without_shuffle(spark, published):
    directory_df = look_up_directory(spark, published[1])
    assert len(directory_df.collect()) == 199
    assert "SortMergeJoin" in get_physical_plan(
        directory_df
    ) and "Exchange" not in get_physical_plan(directory_df)
    with pytest.raises(DataError, match="no finished bucketed table"):
        look_up_directory(spark, published[0])


def test_single_card_lookup_prunes_buckets_in_each_table(spark, published):
    data_dir, output_dir = published
    card_df = look_up_directory(spark, output_dir, " 77 ")
    assert (
        re.findall(
            r"SelectedBucketsCount: (\d+ out of \d+)", get_physical_plan(card_df)
        )
        == ["1 out of 8"] * 3
    )
    assert card_df.collect() == [("77", 1, 77.0, 5.0, 1, 10, 1, "upgrade")]

    history_df = look_up_card_history(spark, output_dir, "7.7E+1", directory=output_dir)
    scans = [
        scan
        for scan in get_physical_plan(history_df).split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", scan)
    ]
    assert scans and all(
        re.search("SelectedBucketsCount: [12] out of 8", scan) for scan in scans
    )
    assert len(history_rows := collect_rows(history_df)) == 4
    assert_same_rows(
        history_rows, collect_rows(look_up_card_history(spark, data_dir, "7.7E+1"))
    )


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k"}
    ):
        write_bucketed(df, tmp_path, "rows", "key", 8)
    files = (
        read_bucketed(spark, tmp_path, "rows")
        .filter("key = 0")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in files) == 20_000 and len(files) > 2


@pytest.mark.parametrize(
    ("n_keys", "max_words", "max_strangers"),
    [(0, 99, 0), (5000, 9999, 0.02), (5000, 64, 1)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, n_keys, max_words, max_strangers
):
    monkeypatch.setattr("tillwise.operators.bloom.MAX_WORDS", max_words)
    df = spark.range(100_000).withColumn("code", F.col("id").cast("string"))
    filtered_df = df.filter(
        bloom_might_contain(df.filter(F.col("id") < n_keys), "code")
    )
    n_true_positives, n_false_positives = filtered_df.agg(
        F.count_if(F.col("id") < n_keys), F.count_if(F.col("id") >= n_keys)
    ).first()
    assert n_true_positives == n_keys and n_false_positives <= max_strangers * 100_000


def test_non_migrated_card_lines_are_filtered_before_shuffle(spark):
    product_exprs = (
        "'SKINCARE' AS axe",
        "string(id % 2) AS brand",
        "string(NULL) AS market",
    )
    lines_df = staged(
        spark.range(9000).selectExpr("string(id % 3000) AS card_code", *product_exprs),
        "lines",
    )
    counts_df = count_migrated_card_purchases(
        staged(spark.range(10).selectExpr("string(id) AS card_code"), "movers"),
        lines_df,
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(counts_df), re.MULTILINE
    )
    assert operators[:4] == ["Scan", "Filter", "HashAggregate", "Exchange"]
    assert re.search(
        r"\(2\) Filter\n.*\nCondition : .*[sS]ubquery.*xxhash64",
        get_physical_plan(counts_df),
    )
    assert sorted(counts_df.collect()) == [
        ("axe", "SKINCARE", 30),
        ("brand", "0", 15),
        ("brand", "1", 15),
    ]
