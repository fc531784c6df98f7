"""Tests for sequence packing: optimal splits against a quadratic reference, and an exact token round trip."""

from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tillwise.llm.packing import PackingConfig, find_optimal_splits, pack_documents
from tillwise.llm.queries import packed_sequences


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 8), st.sampled_from([0, 2, 9])),
        min_size=1,
        max_size=25,
    )
)
def test_optimal_splits_minimise_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    min_costs = [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        candidate_costs = (
            cost + 8 - (position - start)
            for cost, start in zip(min_costs, positions)
            if position - start <= 8
        )
        min_costs.append(min(candidate_costs) + penalty)

    splits = find_optimal_splits(positions, penalties, 8)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 8
    assert (
        sum(8 - np.diff(splits))
        + sum(penalties[positions.index(split)] for split in splits)
        == min_costs[-1]
    )


def test_packing_preserves_all_tokens_in_order(spark, tokenizer, plain_ids):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, generate_text(n, n)) for n in range(10, 60)]
        + [(70, "no end in sight " * 100)]
    )
    config = PackingConfig(sequence_length=48, shard_bytes=4000, run_tokens=700)
    segments = (
        pack_documents(table(spark, rows), tokenizer, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    for _, group in groupby(segments, lambda segment: segment.sequence_id):
        sequence = list(group)
        ends = list(accumulate(segment.length for segment in sequence))
        assert [segment.offset for segment in sequence] == [0, *ends[:-1]]
        assert ends[-1] == sequence[0].sequence_tokens <= 48

    documents = []
    for segment in segments:
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = in_order(
        (doc_id, len(plain_ids(text)) + 1, [*plain_ids(text), 1])
        for doc_id, text in rows
    )
    assert in_order(documents) == expected
    assert [document[0] for document in documents] == [
        document[0] for document in expected
    ]

    reordered_df = pack_documents(
        table(spark, rows[::-1]).repartition(5), tokenizer, config
    )
    assert reordered_df.orderBy("sequence_id", "offset").collect() == segments


def test_shuffled_shards_meet_source_quotas_within_one_document(spark, tokenizer):
    sources = ["web"] * 5 + ["books"] * 2 + [None]
    rows = [(n, generate_text(5 + n % 31, n), sources[n // 100]) for n in range(800)]
    rows += rows[::3]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    first_segments_df = pack_documents(
        docs_df, tokenizer, PackingConfig(shard_bytes=20_000, shuffle_seed=1)
    ).filter("start = 0")
    assignments = collect_sorted_tuples(
        first_segments_df.selectExpr("shiftright(sequence_id, 32) AS shard", "doc_id"),
        "shard",
        "doc_id",
    )
    assert Counter(doc_id for _, doc_id in assignments) == Counter(
        doc_id for doc_id, *_ in rows
    )

    word_counts = Counter()
    n_shards = assignments[-1][0] + 1
    for shard, doc_id in assignments:
        word_counts[shard, rows[doc_id][2]] += len(rows[doc_id][1].split())
    assert n_shards > 5
    for source in set(sources):
        quota = (
            sum(
                len(text.split())
                for _, text, doc_source in rows
                if doc_source == source
            )
            / n_shards
        )
        assert all(
            abs(word_counts[shard, source] - quota) <= 35 for shard in range(n_shards)
        )


def test_shuffle_preserves_edge_cases_and_duplicates_without_source_column(
    spark, tokenizer, plain_ids
):
    rows = EDGE_CASE_DOCUMENTS + [(9, "The same row.")] * 2500
    packed_df = pack_documents(
        table(spark, rows), tokenizer, PackingConfig(shard_bytes=50_000, shuffle_seed=1)
    )
    expected = in_order((doc_id, len(plain_ids(text)) + 1) for doc_id, text in rows)
    assert (
        collect_sorted_tuples(packed_df.filter("start = 0"), "doc_id", "doc_tokens")
        == expected
    )


def test_splits_prefer_document_then_sentence_boundaries_over_padding(spark, tokenizer):
    # Each sentence is four tokens, so the documents have 5, 9 and 5 tokens including the end-of-document token.
    rows = [(1, "It is so."), (2, "It is so. It is so."), (3, "It is so.")]

    def collect_segments(sequence_length):
        packed_df = pack_documents(
            table(spark, rows),
            tokenizer,
            PackingConfig(sequence_length, sentence_cut_penalty=2),
        )
        return collect_sorted_tuples(packed_df, "sequence_id", "doc_id", "length")

    assert collect_segments(10) == [(0, 1, 5), (0, 2, 4), (1, 2, 5), (1, 3, 5)]
    assert collect_segments(18) == [(0, 1, 5), (0, 2, 9), (1, 3, 5)]


def test_sample_needs_little_padding(spark, sample_dir):
    agg_exprs = ("sum(length)", "count(DISTINCT sequence_id)", "count(DISTINCT doc_id)")
    n_tokens, n_sequences, n_documents = (
        packed_sequences(spark, sample_dir).selectExpr(*agg_exprs).first()
    )
    assert n_documents == 1000 and n_tokens / (2048 * n_sequences) > 0.98
