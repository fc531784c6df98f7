"""Tests for encoding, token files and cached token counts against the underlying tokenizer libraries."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tillwise.errors import DataError, SettingsError
from tillwise.llm.queries import arrow_token_files, cached_token_counts
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_files import (
    FileLayout,
    TokenFile,
    read_documents,
    write_token_files,
)
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.llm.word_cache import WordCache

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\xa0\u2003\u3000\x85\x1f\x00é's7!.😀",
    "ll",
    "the",
    "x" * 23,
    "\x00" * 24,
    "<|endoftext|>",
]


@pytest.mark.parametrize("slot_bits", [2, 16])
def test_word_cache_matches_uncached_encoding(tokenizer, plain_ids, slot_bits):
    cache = WordCache(Tokenizer.from_buffer(tokenizer.content), slot_bits)
    rng = random.Random(slot_bits)
    for _ in range(3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(rng.randrange(6))
        ]
        assert [
            ids.tolist() for ids in cache.encode([text.encode() for text in texts])
        ] == list(map(plain_ids, texts))


def test_other_tokenizer_types_match_reference_libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    text = "Some  Text,\nin two lines."
    sentencepiece_path = tokenizer_dir / "piece_bpe_32k.model"
    word_bpe_path = tokenizer_dir / "word_bpe_49k.json"
    expected = {
        sentencepiece_path: SentencePieceProcessor(
            model_file=str(sentencepiece_path)
        ).encode(text),
        word_bpe_path: Tokenizer.from_file(str(word_bpe_path))
        .encode(text, add_special_tokens=False)
        .ids,
    }
    assert {
        path: TokenizerFile.read(path).encode([text.encode()])[0].tolist()
        for path in expected
    } == expected
    with pytest.raises(SettingsError):
        TokenizerFile.read("absent.json")


def test_token_files_round_trip_with_zero_copy_random_access(
    spark, tokenizer, plain_ids, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + [(n, generate_text(n, n)) for n in range(10, 50)]
    output_dir = tmp_path / "with space"
    layout = FileLayout(sequence_length=16, sequences_per_batch=4, shard_bytes=3000)
    manifest = (
        write_token_files(table(spark, rows), tokenizer, output_dir, layout)
        .orderBy("shard")
        .collect()
    )

    stored_rows = read_documents(spark, output_dir).orderBy("start").collect()
    documents = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert in_order(documents) == in_order(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in documents] == [
        doc_id for doc_id, _ in in_order(documents)
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [len(ids) for _, ids in documents]
    )[:-1].tolist()

    token_stream = []
    assert len(manifest) > 3
    for entry in manifest:
        with TokenFile(str(output_dir / entry.file)) as token_file:
            assert (len(token_file), len(token_stream)) == (
                entry.n_sequences,
                entry.first_token,
            )
            allocated_before = pa.total_allocated_bytes()
            sequences = [token_file[i] for i in range(len(token_file))]
            assert pa.total_allocated_bytes() <= allocated_before
            assert {
                (len(ids), len(mask), ids.dtype.itemsize) for ids, mask in sequences
            } == {(16, 16, 2)}
            token_stream += [
                token for ids, mask in sequences for token in ids[mask.to_pylist()]
            ]
    assert token_stream == [token for _, ids in documents for token in ids]
    with pytest.raises(DataError, match="already holds"):
        write_token_files(table(spark, rows), tokenizer, output_dir)


def test_empty_input_produces_no_files_or_counts(spark, tokenizer, tmp_path):
    assert write_token_files(table(spark, []), tokenizer, tmp_path).collect() == []
    assert read_documents(spark, tmp_path).collect() == []
    assert count_tokens(table(spark, []), tokenizer, tmp_path).collect() == []


def test_cache_adds_only_distinct_misses_and_is_keyed_by_tokenizer(
    spark, tokenizer, plain_ids, tmp_path
):
    def count_cache_entries():
        return spark.read.parquet(f"{tmp_path}/token_count_cache.parquet").count()

    def build_expected_rows(rows, from_cache):
        return [
            (doc_id, len((text or "").encode()), len(plain_ids(text)), from_cache)
            for doc_id, text in rows
        ]

    columns = ("doc_id", "n_bytes", "n_tokens", "from_cache")
    initial_rows = EDGE_CASE_DOCUMENTS + [(n, "the same text") for n in range(100, 400)]
    n_distinct_texts = len({text or "" for _, text in initial_rows})
    assert collect_sorted_tuples(
        count_tokens(table(spark, initial_rows), tokenizer, tmp_path), *columns
    ) == in_order(build_expected_rows(initial_rows, False))
    assert count_cache_entries() == n_distinct_texts

    new_rows = [(500, "news"), (501, "news")]
    second_run_df = count_tokens(
        table(spark, initial_rows + new_rows), tokenizer, tmp_path
    )
    assert collect_sorted_tuples(second_run_df, *columns) == in_order(
        build_expected_rows(initial_rows, True) + build_expected_rows(new_rows, False)
    )
    assert count_cache_entries() == n_distinct_texts + 1

    other_tokenizer = TokenizerFile.read("piece_bpe_32k.model")
    lowercase_counts_df = count_tokens(
        table(spark, [(1, "NEWS"), (2, "News")]),
        other_tokenizer,
        tmp_path,
        normalise=F.lower,
    )
    assert collect_sorted_tuples(lowercase_counts_df, *columns) == [
        (1, 4, 1, False),
        (2, 4, 1, False),
    ]
    assert count_cache_entries() == n_distinct_texts + 2


def test_token_queries_match_reference_on_sample_data(spark, sample_dir, plain_ids):
    expected_file_rows = []
    expected_counts = []
    start = 0
    for row in (
        pq.read_table(sample_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = plain_ids(row["text"])
        expected_file_rows.append(
            (row["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 512)
        )
        start += len(ids) + 1
    assert (
        collect_sorted_tuples(
            arrow_token_files(spark, sample_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected_file_rows
    )
    assert (
        collect_sorted_tuples(
            cached_token_counts(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected_counts
    )
