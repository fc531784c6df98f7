"""Tests comparing the shared skew-resistant operators with plain Python reference results."""

from datetime import date
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_by_key, spark_settings
from tillwise.errors import DataError
from tillwise.operators import quantiles, sampling
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.bounded import (
    broadcast_if_small,
    collect_at_most,
    create_small_dataframe,
)
from tillwise.operators.quantiles import summarise_columns
from tillwise.operators.ranking import with_global_rank
from tillwise.operators.sampling import draw_cards, build_sample_filters
from tillwise.operators.skew import Blocks


def make_cards_df(spark, n_cards, n_partitions=4):
    return spark.range(n_cards, numPartitions=n_partitions).select(
        F.col("id").cast("string").alias("card_code")
    )


@given(st.randoms(use_true_random=True), st.sampled_from([(0, 0), (1, 0), (3, 2)]))
def test_blockwise_sums_match_sequential_scan_with_and_without_hot_keys(
    spark, rng, hot_weights
):
    keys = [
        rng.choices(["hot", "warm", str(rng.randrange(300))], [*hot_weights, 2])[0]
        for _ in range(2000)
    ]
    row_ids = [rng.randrange(-(2**63), 2**63) for _ in keys]
    rows = [
        (
            key,
            date(2025, 7, rng.randint(1, 2)),
            row_id,
            rng.randint(-9, 9),
            rng.choice([1, 2, None]),
        )
        for key, row_id in zip(keys, row_ids)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, day date, number bigint, amount int, mark int"
    )
    labels_df = create_small_dataframe(
        spark, [("hot", "hot"), ("7", "7")], "key string, label string"
    )
    blocks = Blocks.measure(df, "key", "day", "number")
    result = collect_by_key(
        blocks.with_preceding(df, ["amount"], ["mark"], [labels_df]), "number"
    )
    assert len(result) == len(rows)
    for key, key_rows in groupby(sorted(rows), key=itemgetter(0)):
        group = [result[row_id] for _, _, row_id, _, _ in key_rows]
        assert [row["amount_before"] for row in group] == [
            0,
            *accumulate(row["amount"] for row in group),
        ][:-1]
        assert [row["mark_before"] for row in group] == [
            None,
            *(row["mark"] for row in group),
        ][:-1]
        assert {row["label"] for row in group} == {key if key in ("hot", "7") else None}


@pytest.fixture
def skewed(spark):
    """Return rows with a third on one hot key, a third with null keys, and exponentially spaced positions."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(30_000).withColumns(
        {"key": key, "position": F.exp(F.col("id") / 100)}
    )


def test_splits_only_hot_keys_into_balanced_ordered_blocks(skewed):
    blocks = Blocks.measure(skewed, "key", "position")
    rows = blocks.split(skewed).toPandas()
    assert blocks.hot_keys == ["hot"]
    assert rows.block[rows.key == "hot"].is_monotonic_increasing
    assert not rows.block[1::3].any()
    assert rows.groupby(["key", "block"], dropna=False).size().max() < len(rows) / 32


def test_splits_tied_timestamps_by_sequence_number(spark):
    offset_seconds = F.when(F.col("id") > 0, 15_000_000).otherwise(0)
    df = spark.range(20_000).select(
        F.lit("hot").alias("key"),
        F.timestamp_seconds(1_750_000_000 + offset_seconds).alias("instant"),
        (F.col("id") + 10**15).alias("number"),
    )
    block_ids = (
        Blocks.measure(df, "key", "instant", "number")
        .split(df)
        .select("block")
        .toPandas()
        .block
    )
    assert block_ids.is_monotonic_increasing
    assert block_ids.value_counts().max() < len(block_ids) / 16


def test_blockwise_lookup_does_not_drop_or_duplicate_rows(skewed):
    blocks = Blocks.measure(skewed, "key", "position")
    joined = collect_by_key(blocks.look_up(skewed, skewed.groupBy("key").count()), "id")
    assert [joined[row_id]["count"] for row_id in range(30_000)] == [
        10_000,
        1,
        None,
    ] * 10_000


@pytest.mark.parametrize(
    "settle_at", [10, quantiles.MAX_VALUES_TO_SETTLE], ids=["by histograms", "at once"]
)
def test_percentiles_are_exact_for_any_distribution(spark, monkeypatch, settle_at):
    monkeypatch.setattr(quantiles, "MAX_VALUES_TO_SETTLE", settle_at)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "heavy_tail": rng.standard_cauchy(2001) ** 5,
            "mostly_zero": rng.choice(
                [0.0, -0.0, 1.0, 7.0], 2001, p=[0.4, 0.3, 0.2, 0.1]
            ),
            "narrow": np.append(1e9 + rng.random(2000) * 1e-3, -1e15),
            "gappy": np.where(rng.random(2001) < 0.5, np.nan, rng.normal(size=2001)),
            "constant": 0.1,
        }
    )
    levels = [0, 25, 50, 60, 99, 100]
    summaries = summarise_columns(
        spark.createDataFrame(pdf).replace(np.nan, None), list(pdf), levels
    )
    for name, summary in summaries.items():
        assert summary.n_values == pdf[name].count()
        expected = np.nanpercentile(pdf[name], levels)
        assert [summary.percentile(level) for level in levels] == pytest.approx(
            expected, rel=1e-13
        )


def test_summary_of_all_null_column_is_empty(spark):
    summary = summarise_columns(
        create_small_dataframe(spark, [(None,)], "value double"), ["value"], [50]
    )["value"]
    assert (summary.n_values, summary.mean, summary.percentile(50)) == (0, None, None)


@pytest.mark.parametrize("value", [float("nan"), float("inf")])
def test_percentiles_reject_non_finite_values(spark, value):
    with pytest.raises(DataError, match="finite"):
        summarise_columns(
            create_small_dataframe(spark, [(1.0,), (value,)], "value double"),
            ["value"],
            [50],
        )


def test_small_samples_have_exact_size_and_are_independent_of_partitioning(spark):
    def sample_card_codes(df, seed):
        return set(collect_by_key(draw_cards(df, 300, 20_000, seed), "card_code"))

    sample = sample_card_codes(make_cards_df(spark, 20_000), 42)
    assert len(sample) == 300
    assert (
        sample
        == sample_card_codes(make_cards_df(spark, 20_000, 1).repartition(7), 42)
        != sample_card_codes(make_cards_df(spark, 20_000), 43)
    )


@pytest.mark.parametrize("n_lots", [2**53, 5], ids=["distinct lots", "tied lots"])
def test_large_samples_have_exact_size(spark, monkeypatch, n_lots):
    original_sample_key = sampling.lot
    monkeypatch.setattr(
        sampling,
        "lot",
        lambda seed: F.floor(original_sample_key(seed) * float(n_lots)) / float(n_lots),
    )
    df = make_cards_df(spark, 1003)
    samples = [
        frozenset(collect_by_key(df.where(predicate), "card_code"))
        for predicate in build_sample_filters(df, 802, 1003, [1, 2, 3])
    ]
    assert [len(sample) for sample in samples] == [802] * 3
    assert len(set(samples)) == 3


@pytest.mark.parametrize("max_collected", [6, 1], ids=["collected", "shuffled"])
def test_batch_sums_include_every_row(spark, monkeypatch, max_collected):
    monkeypatch.setattr(
        "tillwise.operators.array_sums.MAX_COLLECTED_NUMBERS", max_collected
    )
    monkeypatch.setattr("tillwise.operators.array_sums.ARRAYS_PER_MERGE", 2)

    def count_and_sum(batch):
        return np.array([[len(batch), batch["id"].to_numpy().sum()]])

    total = sum_batches(spark.range(25_000, numPartitions=3), count_and_sum, (1, 2))
    assert total.tolist() == [[25_000, sum(range(25_000))]]


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3)) == 3
    with pytest.raises(DataError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3)


def test_only_small_tables_get_broadcast_hint(spark):
    df = spark.range(5)
    assert broadcast_if_small(df, max_rows=4) is df
    assert broadcast_if_small(df, max_rows=5) is not df


def test_range_partitioned_ranks_match_single_partition_ranks(spark):
    report_df = spark.range(2_000).select(
        "id", F.nullif(F.col("id") * 7 % 3, F.lit(0)).alias("sales")
    )
    order = (F.desc("sales"), "id")
    expected = sorted(range(2_000), key=lambda row_id: (-(row_id * 7 % 3), row_id))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        baseline_df = with_global_rank(report_df, *order)
        partitioned_df = with_global_rank(report_df, *order, rows_per_task=100)
        assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 1
    assert baseline_df.dtypes == partitioned_df.dtypes
    for df in (baseline_df, partitioned_df):
        assert {
            rank: row["id"] for rank, row in collect_by_key(df, "rank_no").items()
        } == dict(enumerate(expected, 1))
