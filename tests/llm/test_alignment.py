"""Test token alignment against a byte-level reference implementation built on both tokenizer libraries."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, in_order, table, collect_sorted_tuples
from tillwise.errors import SettingsError
from tillwise.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_id_pairs,
    build_token_links,
    with_link_support,
)
from tillwise.llm.queries import (
    DEFAULT_OTHER_TOKENIZER,
    DEFAULT_TOKENIZER,
    tokenizer_alignment,
)
from tillwise.llm.sparse import Csr
from tillwise.llm.tasks import lengths_to_offsets
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.sources.tables import read_table, write_table

TEXTS = [
    "<s> </s><unk> <0x41>",
    "not \u2581 spelt back",
    " ",
    "   a  \n\n b ",
    "日本語 🙂\x00\xad",
    "=" * 999,
    "a" * 1001,
]
ROWS = [*EDGE_CASE_DOCUMENTS, *enumerate(TEXTS, start=100)]


@pytest.fixture(scope="module")
def tokenizers(tokenizer):
    return TokenizerPair.of(tokenizer, TokenizerFile.read(DEFAULT_OTHER_TOKENIZER))


@pytest.fixture(scope="module")
def aligned_plainly():
    """A reference aligner returning both token id lists, the byte overlap per token pair, and groups as token ranges."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / DEFAULT_OTHER_TOKENIZER)
    )

    def align(text):
        if not text or "\u2581" in text:
            return [], [], {}, []
        a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
        b_ids = b_tokenizer.encode(text)
        b_pieces = (
            (
                " "
                if b_tokenizer.is_byte(b_id)
                else b_tokenizer.id_to_piece(b_id).replace("\u2581", " ")
            )
            for b_id in b_ids
        )
        byte_lengths = [len(token) for token in a_encoding.tokens], [
            len(piece.encode()) for piece in b_pieces
        ]
        byte_to_token = (
            [index for index, length in enumerate(lengths) for _ in range(length)]
            for lengths in byte_lengths
        )
        a_ends, b_ends = (
            {end: index for index, end in enumerate(accumulate(lengths, initial=0))}
            for lengths in byte_lengths
        )
        group_spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        groups = [
            (range(a_ends[start], a_ends[end]), range(b_ends[start], b_ends[end]))
            for start, end in group_spans
        ]
        return a_encoding.ids, b_ids, Counter(zip(*byte_to_token, strict=True)), groups

    return align


def build_expected_report(rows, align):
    alignments = [(doc_id, *align(text)) for doc_id, text in rows]
    pair_counts = Counter(
        (a_ids[i], b_ids[j])
        for _, a_ids, b_ids, links, _ in alignments
        for i, j in links
    )
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, a_ids, b_ids, links, groups in alignments:
        serialized_groups = (
            (
                ",".join(str(a_ids[i]) for i in left),
                ",".join(str(b_ids[j]) for j in right),
            )
            for left, right in groups
        )
        digest = (
            hashlib.sha256(
                ";".join(map("|".join, serialized_groups)).encode()
            ).hexdigest()
            if groups
            else ""
        )
        support = sum(
            pair_counts[a_ids[i], b_ids[j]] == max_counts[b_ids[j]] for i, j in links
        ), sum(pair_counts[a_ids[i], b_ids[j]] for i, j in links)
        n_group_links = sum(len(left) * len(right) for left, right in groups)
        yield doc_id, len(a_ids), len(b_ids), len(groups), len(
            links
        ), *support, digest, n_group_links


@pytest.mark.parametrize("shape", [(0, 3, 2), (4, 0, 2), (1, 1, 1), (30, 20, 25)])
def test_sparse_matmul_matches_dense(shape, monkeypatch):
    def to_csr(dense):
        rows, columns = np.nonzero(dense)
        return Csr(
            lengths_to_offsets(np.count_nonzero(dense, axis=1)),
            columns,
            dense[rows, columns],
            dense.shape[1],
        )

    monkeypatch.setattr("tillwise.llm.sparse.TERMS_PER_BLOCK", 50)
    rng, (n_rows, n_inner, n_columns) = np.random.default_rng(0), shape
    left, right = (
        rng.integers(-6, 4, (n, n_inner)).clip(0) for n in (n_rows, n_columns)
    )
    actual = to_csr(left) @ to_csr(right).transposed()
    expected = to_csr(left @ right.T)
    assert all(
        np.array_equal(getattr(actual, name), value)
        for name, value in vars(expected).items()
    )


@pytest.mark.parametrize("n_common", [1_000_000, 20])
def test_report_matches_reference_on_edge_cases(
    spark, tmp_path, monkeypatch, aligned_plainly, n_common
):
    monkeypatch.setattr("tillwise.llm.alignment.COMMON_PAIRS", n_common)
    write_table(table(spark, ROWS), tmp_path, "documents")
    assert collect_sorted_tuples(tokenizer_alignment(spark, tmp_path), "*") == in_order(
        build_expected_report(ROWS, aligned_plainly)
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir, aligned_plainly):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted_tuples(
        tokenizer_alignment(spark, sample_dir), "*"
    ) == in_order(build_expected_report(rows, aligned_plainly))


def test_overlap_links_group_links_and_pair_counts_match_reference(
    spark, tokenizers, aligned_plainly
):
    expected_overlap_links, expected_group_links = [], []
    for doc_id, text in ROWS:
        a_ids, b_ids, links, groups = aligned_plainly(text)
        expected_overlap_links += [
            (doc_id, i, j, a_ids[i], b_ids[j], n_bytes)
            for (i, j), n_bytes in links.items()
        ]
        expected_group_links += [
            (doc_id, i, j, a_ids[i], b_ids[j], 1)
            for group in groups
            for i, j in product(*group)
        ]
    docs = table(spark, ROWS)
    assert Counter(build_token_links(docs, tokenizers).collect()) == Counter(
        expected_overlap_links
    )
    assert Counter(
        build_token_links(docs, tokenizers, by_group=True).collect()
    ) == Counter(expected_group_links)
    pair_counts = count_id_pairs(align_tokens(docs, tokenizers), tokenizers).collect()
    assert {(row.a_id, row.b_id): row["count"] for row in pair_counts} == Counter(
        link[3:5] for link in expected_overlap_links
    )


def test_handles_empty_input_and_rejects_lossy_tokenizer(spark, tokenizers):
    for rows in ([], [(1, None), (2, "")]):
        support_df = with_link_support(
            align_tokens(table(spark, rows), tokenizers), tokenizers
        )
        assert collect_sorted_tuples(
            support_df, "doc_id", "n_links", "count_sum", "groups"
        ) == [(row[0], 0, 0, "") for row in rows]
    with pytest.raises(SettingsError):
        TokenizerPair.of(TokenizerFile.read("word_bpe_49k.json"), tokenizers.b)
