"""Tests for the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, collect_sorted_tuples
from tests.support import collect_by_key, collect_rows, run_duckdb_query
from tillwise.errors import DataError
from tillwise.llm import permutations
from tillwise.llm.permutation_index import (
    EXHAUSTIVE_SEARCH,
    IndexConfig,
    PermutationIndex,
    find_nearest_neighbours,
)
from tillwise.llm.permutations import (
    Described,
    IndexShard,
    footrule_distances,
    nearest_pivots,
    normalise_rows,
)
from tillwise.llm.queries import permutation_neighbours
from tillwise.llm.queries_sql import EXACT_NEIGHBOURS_SQL

SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rankings = (
        (
            query_id,
            np.argsort(
                -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
            ),
        )
        for query_id in query_ids
    )
    return [
        (query_id, rank, vec_id)
        for query_id, ranking in rankings
        for rank, vec_id in enumerate(ranking[ranking != query_id][:k], 1)
    ]


def reference_footrule(left, right, n_pivots):
    return sum(
        abs([*left, pivot].index(pivot) - [*right, pivot].index(pivot))
        for pivot in range(n_pivots)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_recall_and_scores_on_sample_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in run_duckdb_query(data_dir, EXACT_NEIGHBOURS_SQL)
    }
    actual = collect_by_key(
        permutation_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair]["score"] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )


@pytest.mark.parametrize("cells_per_step", [50, 10**6])
def test_shard_reranks_only_top_footrule_candidates_from_probed_files(
    monkeypatch, cells_per_step
):
    monkeypatch.setattr(permutations, "CELLS_PER_STEP", cells_per_step)
    rng = np.random.default_rng(0)
    vectors = normalise_rows(rng.normal(size=(90, 6))).astype(float)
    pivots = normalise_rows(rng.normal(size=(30, 6)))
    indexed = Described(np.arange(90), nearest_pivots(vectors, pivots, 7), vectors)
    assert (
        indexed.permutations.tolist() == np.argsort(-vectors @ pivots.T)[:, :7].tolist()
    )
    queries = indexed.take(slice(12))
    probed_files = [rng.choice(30, 1 + n, replace=False).tolist() for n in range(12)]
    distances = [
        [
            reference_footrule(indexed_perm, query_perm, 30)
            for query_perm in queries.permutations
        ]
        for indexed_perm in indexed.permutations
    ]
    assert (
        footrule_distances(indexed.permutations, queries.permutations, 30).tolist()
        == distances
    )

    expected = []
    for query_id in range(12):
        scanned_rows = [
            row
            for row in range(90)
            if indexed.permutations[row, 0] in probed_files[query_id]
        ]
        candidates = set(
            sorted(scanned_rows, key=lambda row: distances[row][query_id])[:6]
        ) - {query_id}
        expected += [
            (query_id, row)
            for row in sorted(
                candidates, key=lambda row: -vectors[row] @ vectors[query_id]
            )[:3]
        ]
    query_ids, neighbour_ids, _ = IndexShard(indexed, 30).search(
        queries, pa.array(probed_files), n_reranked=6, k=3
    )
    assert list(zip(query_ids, neighbour_ids)) == expected


def test_search_finds_true_neighbours_across_split_files_and_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    embeddings_df = make_embeddings_df(spark, vectors)
    index = PermutationIndex.build(
        embeddings_df, 3, IndexConfig(0.5, 8, shard_rows=30, block_rows=15)
    )
    assert np.diff(index.file_bounds).max() > 30
    queries_df = embeddings_df.filter("vec_id < 40")
    expected = brute_force_neighbours(vectors, range(40), 3)
    assert (
        collect_sorted_tuples(
            index.search(queries_df, EXHAUSTIVE_SEARCH), "query_id", "rank", "vec_id"
        )
        == expected
    )
    assert index.recall(queries_df) >= 0.9


def test_search_prunes_clustered_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32))[
        rng.integers(200, size=30_000)
    ] + 0.4 * rng.normal(size=(30_000, 32))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    index = PermutationIndex.build(embeddings_df, 5)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    actual = set(collect_sorted_tuples(index.search(queries_df), "query_id", "vec_id"))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force_neighbours(
            vectors, range(0, 30_000, 50), 5
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
    assert {vec_id for query_id, vec_id in actual if query_id == 150} == {
        0,
        3,
        6,
        9,
        12,
    }

    file_sizes = np.diff(index.file_bounds)
    n_scanned = sum(
        file_sizes[probe["files"]].sum()
        for probe in collect_rows(index.visits(queries_df, index.effort.n_files))
    )
    assert n_scanned < 0.05 * 600 * 30_000


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None, math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (1, [-3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    rows_3d = [(20, [1.0, 0.0, 0.0]), (21, [0.0, 0.0, 2.0])]
    embeddings_df = table(
        spark, [*rows, *enumerate(invalid_vectors, 10), *rows_3d], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id BETWEEN 10 AND 20"), 5
    )
    assert collect_sorted_tuples(neighbours_df, *neighbours_df.columns) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
        (20, 1, 21, 0.0),
    ]
    with pytest.raises(DataError, match="lengths 2 and 3"):
        PermutationIndex.build(embeddings_df, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = PermutationIndex.build(table(spark, rows, SCHEMA), 5)
    assert index.search(table(spark, [(0, [1.0])], SCHEMA)).collect() == []
