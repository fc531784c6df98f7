"""Test source mixing against a reference apportionment that allocates one block at a time."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, in_order, table, collect_sorted_tuples
from tests.support import assert_same_rows, collect_rows, run_duckdb_query
from tillwise.errors import SettingsError
from tillwise.llm.mixing import MixConfig, mix_documents, plan_mix
from tillwise.llm.queries import source_mix
from tillwise.llm.queries_sql import SOURCE_SIZES_SQL

SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCKS = MixConfig(block_words=7, blocks_per_shard=40)
# In code point order, the sources get weights 5, 2, 1, 5, 2. Of the 3,000-word budget, "B" and "b" hit their
# upsampling cap and the other sources share the remaining 2,400.
SIZES = {"B": 100, "a": 600, "ab": 500, "b": 200, None: 600}
TARGETS = {"B": 200.0, "a": 960.0, "ab": 480.0, "b": 400.0, None: 960.0}


def make_corpus():
    rng, rows = random.Random(0), []
    for source, n_words in SIZES.items():
        boundaries = sorted(rng.sample(range(1, n_words), n_words // 20))
        rows += [
            (len(rows) + i, "w " * (end - start), source)
            for i, (start, end) in enumerate(
                zip([0, *boundaries], [*boundaries, n_words])
            )
        ]
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(table(spark, make_corpus(), SCHEMA), SMALL_BLOCKS)


def test_targets_are_capped_and_excess_is_redistributed(mix):
    assert dict(collect_sorted_tuples(mix.documents, "source", "target")) == TARGETS


def test_quotas_match_sainte_lague_apportionment(mix):
    blocks_by_source, expected = Counter(), Counter()
    for block_index in range(round(3000 / 7)):
        next_source = max(
            TARGETS,
            key=lambda source: TARGETS[source] / (2 * blocks_by_source[source] + 1),
        )
        blocks_by_source[next_source] += 1
        expected[block_index // 40, next_source] += 1
    assert collect_sorted_tuples(mix.quotas, "shard", "source", "n_blocks") == in_order(
        (*key, n_blocks) for key, n_blocks in expected.items()
    )


def test_pieces_fill_quotas_and_sample_words_evenly(mix):
    shard_words, usage_counts = Counter(), Counter()
    for piece in mix.pieces.collect():
        shard_words[piece.shard, piece.source] += piece.n_words
        usage_counts.update(
            (piece.doc_id, piece.first_word + offset) for offset in range(piece.n_words)
        )
    allocated_words = Counter()
    for shard, source, n_blocks in collect_sorted_tuples(
        mix.quotas, "shard", "source", "n_blocks"
    ):
        assert shard_words[shard, source] == min(
            7 * n_blocks, 2 * SIZES[source] - allocated_words[source]
        )
        allocated_words[source] += shard_words[shard, source]
    for row in mix.documents.collect():
        counts = [
            usage_counts[row.doc_id, word_index] for word_index in range(row.size)
        ]
        assert sum(counts) == row.taken
        assert all(
            abs(count - allocated_words[row.source] / row.source_size) < 1
            for count in counts
        )


def test_sampling_depends_on_seed_not_row_order(spark, mix):
    reordered_df = table(spark, make_corpus()[::-1], SCHEMA).repartition(5)
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            mix_documents(reordered_df, SMALL_BLOCKS), "doc_id"
        )
    )
    assert copy_counts == Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.documents.collect()}
    )
    reseeded_mix = plan_mix(reordered_df, replace(SMALL_BLOCKS, seed=1))
    assert collect_sorted_tuples(
        reseeded_mix.documents, "doc_id", "taken"
    ) != collect_sorted_tuples(mix.documents, "doc_id", "taken")


def test_handles_edge_cases_named_weights_and_empty_input(spark):
    rows = [(*row, "wanted") for row in EDGE_CASE_DOCUMENTS] + [
        (20, "left out", "other"),
        (21, None, "blank"),
    ]
    config = MixConfig(named_weights={"wanted": 1, "blank": 3}, volume=9, block_words=1)
    docs = table(spark, rows, SCHEMA)
    mixed_df = mix_documents(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(mixed_df, "doc_id", "text") == in_order(
        2 * [row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()]
    )
    assert plan_mix(table(spark, [], SCHEMA)).documents.collect() == []
    with pytest.raises(SettingsError):
        MixConfig(weights=(1.0, -1.0))


def test_sources_smaller_than_a_block_are_within_one_word_of_target(spark):
    rows = [(n, "w " * 12, f"small {n}") for n in range(60)] + [
        (n, "w " * 100, "large") for n in range(100, 200)
    ]
    source_totals = (
        plan_mix(table(spark, rows, SCHEMA))
        .documents.groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(source_totals) == 61 and all(
        abs(sampled_words - target) <= 1 for _, target, sampled_words in source_totals
    )


def test_query_matches_reference_sql_and_meets_targets(spark, sample_dir):
    result_df = source_mix(spark, sample_dir)
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "size", "source_size")),
        run_duckdb_query(sample_dir, SOURCE_SIZES_SQL),
    )
    source_totals = (
        result_df.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert all(abs(row["sum(taken)"] - row.target) <= 64 for row in source_totals)
    assert result_df.filter("taken > 2 * size").isEmpty()
