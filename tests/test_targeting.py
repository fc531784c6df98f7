"""Test that audience index queries match plain set operations, regardless of how the input is batched."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tests.tables import make_line, write_tables
from tillwise.errors import DataError, SettingsError
from tillwise.operators import audiences
from tillwise.plans import targeting
from tillwise.plans.targeting_sql import AUDIENCE_OVERLAPS_SQL, AUDIENCE_SIZES_SQL
from tillwise.sources.audience_index import AudienceIndex
from tillwise.sources.feature_store import FeatureStore
from tillwise.sources.tables import staged

N_CARDS = 100_000
RULES = {
    "all": "true",
    "axe=even": "id % 2 = 0",
    "axe=third": "id % 3 = 0",
    "channel=late": "id >= 65536",
}
EVERYONE, EVEN, THIRD, LATE = (
    set(range(start, N_CARDS + 1, step))
    for start, step in ((1, 1), (2, 2), (3, 3), (65536, 1))
)


@pytest.fixture(scope="module")
def sets(spark):
    """Build audience bitmaps spanning four blocks of cards. One audience has no bitmap in the first block."""
    names = F.array(*(F.when(F.expr(rule), name) for name, rule in RULES.items()))
    members = spark.range(1, N_CARDS + 1).select(
        F.col("id").alias("card_no"), F.explode(names).alias("audience")
    )
    return staged(
        audiences.build_audience_bitmaps(
            members.dropna().withColumn("sales_month", F.lit(date(2025, 1, 1)))
        ),
        "sets",
    )


@pytest.mark.parametrize(
    ("all_of", "any_of", "none_of", "expected"),
    [
        (
            ["axe=even", "channel=late", "axe=even"],
            [],
            ["axe=third"],
            (EVEN & LATE) - THIRD,
        ),
        (["all", "axe=even"], ["axe=third", "channel=late"], [], EVEN & (THIRD | LATE)),
        ([], [], ["channel=late", "axe=unsold"], EVERYONE - LATE),
        (["axe=unsold"], [], [], set()),
        (["axe=even"], [], ["axe=even"], set()),
    ],
)
def test_selections_match_set_operations(sets, all_of, any_of, none_of, expected):
    actual = (
        audiences.select_audience_cards(sets, all_of, any_of, none_of)
        .toArrow()["card_no"]
        .to_pylist()
    )
    assert sorted(actual) == sorted(expected)


def test_overlaps_are_summed_across_blocks(sets):
    pairs = collect_by_key(
        audiences.compute_audience_overlaps(sets), "audience", "other_audience"
    )
    pair = pairs["channel=late", "axe=third"]
    assert len(pairs) == 6
    assert (pair["n_cards"], pair["other_cards"], pair["shared_cards"]) == (
        len(LATE),
        len(THIRD),
        len(LATE & THIRD),
    )


def test_malformed_audience_names_and_missing_index_raise(spark, sets, tmp_path):
    with pytest.raises(SettingsError, match="not by brand"):
        audiences.select_audience_cards(sets, [], [], ["brand=Rose"])
    with pytest.raises(SettingsError, match="named like"):
        audiences.select_audience_cards(sets, [], [], ["axe"])
    with pytest.raises(DataError, match="no audience index"):
        AudienceIndex(spark, tmp_path).sets()


def test_incremental_index_matches_full_input_after_overlapping_batches_and_failed_commit(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    index_dir = tmp_path / "index"
    lines = [
        make_line(
            f"c{i // 9 + rng.randrange(9)}",
            "t",
            f"{rng.randint(1, 3)}/5/2025",
            axe=rng.choice(["A", "B", None]),
        )
        for i in range(300)
    ]

    def ingest_batch(batch):
        # Each batch overwrites the input table, so earlier lines cannot be reread.
        return targeting.build_audience_index(
            spark, write_tables(tmp_path, ticket_lines=batch), index_dir
        )

    def fail_commit(*_):
        raise RuntimeError("stopped halfway")

    ingest_batch(lines[100:])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped halfway"
    ):
        patch.setattr(FeatureStore, "commit", fail_commit)
        ingest_batch([make_line("never committed", "t", "2/5/2025", axe="A")])
    ingest_batch(lines[:150])
    sizes = collect_rows(ingest_batch(lines[100:]))
    assert len(list(index_dir.glob("audience_index/versions/*.json"))) == 2

    full_input_dir = write_tables(tmp_path, ticket_lines=lines)
    assert_same_rows(sizes, run_duckdb_query(full_input_dir, AUDIENCE_SIZES_SQL))
    assert_same_rows(
        collect_rows(targeting.audience_overlaps(spark, index_dir)),
        run_duckdb_query(full_input_dir, AUDIENCE_OVERLAPS_SQL),
    )

    february = [row for row in lines if row["transaction_date"].startswith("2/")]
    axe_a_cards, axe_b_cards = (
        {row["card_code"] for row in february if row["axe"] == axe} for axe in "AB"
    )
    actual = targeting.select_audience(
        spark,
        index_dir,
        ("axe=A",),
        (),
        ("axe=B",),
        date(2025, 2, 20),
        date(2025, 2, 1),
    )
    assert (
        sorted(card for (card,) in actual.collect())
        == sorted(axe_a_cards - axe_b_cards)
        != []
    )
