"""Token alignment between two tokenizers, for transferring embeddings, labels or logits across vocabularies.

Tokenizers A and B tokenize the same bytes. Given their token-by-byte incidence matrices ``A`` and ``B``, ``A @ B.T``
counts the bytes shared by each token pair; its entries are the *overlap links*. Token boundaries common to both split
the text into *groups*. Given the group-by-token incidence matrices ``Ga`` and ``Gb``, the entries of ``Ga.T @ Gb`` are
the *shared-group links*. A batch of texts forms one block-diagonal matrix, and texts are never shuffled.

A text has no tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers. Texts are
never truncated. Rows with null or duplicate ids are kept, other columns are ignored, and empty input gives no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, sum_where
from tillwise.llm.documents import doc_id, row_no, text_bytes
from tillwise.llm.sparse import Csr
from tillwise.llm.tasks import Batches, slice_batches, map_batches, lengths_to_offsets
from tillwise.llm.token_bytes import ByteTokenizer, byte_cutter
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.sources.tables import staged

# Number of most frequent id pairs whose counts are broadcast (17 MB in total). The rest use a shuffle join.
COMMON_PAIRS = 1_000_000
LINKS_PER_COUNT_BATCH = 1 << 22

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
_ALIGNMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", *_SIZE_COLUMNS), pa.int64()),
        "groups": pa.string(),
        "links": pa.binary(),
    }
)
_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "a_no", "b_no", "a_id", "b_id", "weight"), pa.int64())
)
_PAIR_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "count": pa.int64()})
_SUPPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("row_no", "n_best", "count_sum"), pa.int64()),
        "rare": pa.list_(pa.int64()),
    }
)
# In ``groups``, the delimiter after an id marks what follows: another id, the B side, the next group, or end of text.
_DELIMITERS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A and B. An id pair is encoded as one ``pair_type`` integer, ``a_id * n_b_ids + b_id``."""

    a: TokenizerFile
    b: TokenizerFile
    n_b_ids: int
    pair_type: np.dtype

    @classmethod
    def of(cls, a: TokenizerFile, b: TokenizerFile) -> "TokenizerPair":
        """Build a pair, raising ``SettingsError`` unless each tokenizer is a byte-level BPE or SentencePiece model."""
        n_a_ids, n_b_ids = (len(byte_cutter(file).spellings) for file in (a, b))
        return cls(
            a, b, n_b_ids, np.dtype("<u4" if n_a_ids * n_b_ids <= 2**32 else "<i8")
        )


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch of texts: token ``ids``, their byte offsets, and each text's token offsets."""

    ids: np.ndarray
    byte_bounds: np.ndarray
    text_bounds: np.ndarray


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one alignment per row of ``docs``, with counts of tokens, groups and both kinds of links.

    ``groups`` lists the ids by group, as in ``a1,a2|b1;a3|b2,b3``. ``links`` packs the id pair of every overlap link,
    for ``count_id_pairs`` and ``with_link_support``. For a text with no tokens, the counts are 0 and both are empty.
    """

    def align_batches(batches: Batches) -> Batches:
        return (_align_batch(batch, tokenizers) for batch in slice_batches(batches))

    return map_batches(
        docs.select(doc_id(), text_bytes()), align_batches, _ALIGNMENT_SCHEMA
    )


def build_token_links(
    docs: DataFrame, tokenizers: TokenizerPair, by_group: bool = False
) -> DataFrame:
    """Return one row per overlap link (shared-group link if ``by_group``), with both tokens' positions and ids.

    Positions are 0-based within each text. ``weight`` is the number of shared bytes, or 1 for a shared-group link.
    """

    def emit_links(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            a, b = _tokenize_with_both(batch["text"], tokenizers)
            left, right = _group_factors(a, b) if by_group else _overlap_factors(a, b)
            for row_offset, block in left.product_blocks(right):
                a_idx = row_offset + block.rows()
                b_idx = block.columns
                text_idx = np.searchsorted(a.text_bounds, a_idx, "right") - 1
                positions = (
                    a_idx - a.text_bounds[text_idx],
                    b_idx - b.text_bounds[text_idx],
                )
                columns = [
                    batch["doc_id"].take(text_idx),
                    *positions,
                    a.ids[a_idx],
                    b.ids[b_idx],
                    block.values,
                ]
                yield pa.record_batch(columns, schema=_LINKS_SCHEMA)

    return map_batches(docs.select(doc_id(), text_bytes()), emit_links, _LINKS_SCHEMA)


def count_id_pairs(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the link ``count`` for each (``a_id``, ``b_id``) pair in the output of ``align_tokens``.

    ``is_best`` flags the pairs with the highest count for their B id, including ties. Tasks pre-aggregate before the
    shuffle, and a B id has at most one row per A id, so frequent tokens do not cause skew.
    """
    pair_type = tokenizers.pair_type
    n_b_ids = tokenizers.n_b_ids

    def emit_partial_counts(batches: Batches) -> Batches:
        for pairs in _rebatch_arrays(
            (
                _unpack_links(batch["links"], pair_type)[0]
                for batch in slice_batches(batches, "links")
            )
        ):
            yield pa.record_batch(
                list(np.unique(pairs, return_counts=True)), schema=_PAIR_COUNTS_SCHEMA
            )

    counts = (
        map_batches(aligned.select("links"), emit_partial_counts, _PAIR_COUNTS_SCHEMA)
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    id_exprs = (f"pair DIV {n_b_ids} AS a_id", f"pair % {n_b_ids} AS b_id")
    is_best = F.expr("count = max(count) OVER (PARTITION BY b_id)")
    return counts.selectExpr("pair", *id_exprs, "count").withColumn("is_best", is_best)


def with_link_support(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Replace ``links`` in the output of ``align_tokens`` with corpus-wide support metrics.

    ``count_sum`` sums the pair counts of a row's links, and ``n_best`` counts its links whose pair is ``is_best``.
    Common pairs use a broadcast lookup. The rest are joined, and no such join key can exceed a millionth of all links.
    """
    spark = aligned.sparkSession
    pair_type = tokenizers.pair_type
    staged_rows = staged(aligned.withColumn("row_no", row_no()), "aligned-tokens")
    counts = staged(
        count_id_pairs(staged_rows, tokenizers).select("pair", "count", "is_best"),
        "id-pair-counts",
    )
    common_counts = (
        counts.orderBy(F.desc("count"), "pair")
        .limit(COMMON_PAIRS)
        .toArrow()
        .sort_by("pair")
    )
    broadcast_counts = spark.sparkContext.broadcast(
        [column.to_numpy() for column in common_counts.columns]
    )

    def look_up_common_pairs(batches: Batches) -> Batches:
        return (
            _compute_link_support(batch, pair_type, *broadcast_counts.value)
            for batch in slice_batches(batches, "links")
        )

    partial_support = staged(
        map_batches(
            staged_rows.select("row_no", "links"), look_up_common_pairs, _SUPPORT_SCHEMA
        ),
        "link-support",
    )
    rare_support = (
        partial_support.select("row_no", F.explode("rare").alias("pair"))
        .join(hint_sort_merge_join(counts), "pair")
        .groupBy("row_no")
        .agg(
            sum_where(F.col("is_best"), F.lit(1)).alias("rare_n_best"),
            F.sum("count").alias("rare_count_sum"),
        )
    )
    totals = {
        name: F.col(name) + zero_if_null(f"rare_{name}")
        for name in ("n_best", "count_sum")
    }
    return (
        staged_rows.drop("links")
        .join(hint_sort_merge_join(partial_support.drop("rare")), "row_no")
        .join(hint_sort_merge_join(rare_support), "row_no", "left")
        .withColumns(totals)
        .drop("row_no", "rare_n_best", "rare_count_sum")
    )


def _tokenize_with_both(
    texts: pa.Array, tokenizers: TokenizerPair
) -> tuple[_TokenizedBatch, _TokenizedBatch]:
    """Tokenize ``texts`` with both tokenizers. A text that fails either round trip gets no tokens."""
    byte_tokenizers = (byte_cutter(tokenizers.a), byte_cutter(tokenizers.b))
    raw_texts = texts.to_pylist()
    encoded = [tokenizer.encode(raw_texts) for tokenizer in byte_tokenizers]
    expected = pa.array(
        [b" " + text if text else None for text in raw_texts], pa.large_binary()
    )
    valid_mask = np.logical_and(
        *(
            _round_trip_mask(tokenizer, ids, expected)
            for tokenizer, ids in zip(byte_tokenizers, encoded)
        )
    )
    a, b = (
        [
            ids if is_valid else ids[:0]
            for ids, is_valid in zip(sequences, valid_mask, strict=True)
        ]
        for sequences in encoded
    )
    return _flatten_tokens(byte_tokenizers[0], a), _flatten_tokens(
        byte_tokenizers[1], b
    )


def _round_trip_mask(
    tokenizer: ByteTokenizer, encoded: list[np.ndarray], expected: pa.Array
) -> np.ndarray:
    bounds = lengths_to_offsets([len(ids) for ids in encoded])
    tokens = tokenizer.spellings.take(np.concatenate(encoded))
    decoded = pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, tokens), pa.scalar(b"", pa.large_binary())
    )
    return pc.equal(decoded, expected).fill_null(False).to_numpy(zero_copy_only=False)


def _flatten_tokens(
    tokenizer: ByteTokenizer, encoded: list[np.ndarray]
) -> _TokenizedBatch:
    ids = np.concatenate(encoded)
    n_bytes = pc.binary_length(tokenizer.spellings).to_numpy()
    return _TokenizedBatch(
        ids,
        lengths_to_offsets(n_bytes[ids]),
        lengths_to_offsets([len(text_ids) for text_ids in encoded]),
    )


def _overlap_factors(a: _TokenizedBatch, b: _TokenizedBatch) -> tuple[Csr, Csr]:
    """Return ``A`` and ``B.T``, whose product gives the overlap links."""
    return Csr.of_ranges(a.byte_bounds), Csr.of_ranges(b.byte_bounds).transposed()


def _group_incidence(tokens: _TokenizedBatch, other_tokens: _TokenizedBatch) -> Csr:
    """Return the group-by-token incidence matrix for ``tokens``."""
    return Csr.of_ranges(
        np.flatnonzero(
            np.isin(tokens.byte_bounds, other_tokens.byte_bounds, kind="table")
        )
    )


def _group_factors(a: _TokenizedBatch, b: _TokenizedBatch) -> tuple[Csr, Csr]:
    """Return ``Ga.T`` and ``Gb``, whose product gives the shared-group links."""
    return _group_incidence(a, b).transposed(), _group_incidence(b, a)


def _align_batch(batch: pa.RecordBatch, tokenizers: TokenizerPair) -> pa.RecordBatch:
    a, b = _tokenize_with_both(batch["text"], tokenizers)
    a_bytes, b_bytes_transposed = _overlap_factors(a, b)
    overlaps = a_bytes @ b_bytes_transposed
    link_bounds = overlaps.bounds[a.text_bounds]
    pairs = (
        a.ids[overlaps.rows()].astype(np.int64) * tokenizers.n_b_ids
        + b.ids[overlaps.columns]
    )
    links = [
        text_pairs.tobytes()
        for text_pairs in np.split(
            pairs.astype(tokenizers.pair_type), link_bounds[1:-1]
        )
    ]

    a_groups = _group_incidence(a, b)
    b_groups = _group_incidence(b, a)
    group_bounds = np.searchsorted(a_groups.bounds, a.text_bounds)
    # Each token belongs to one group, so shared-group links can be counted without materialising the matrix product.
    n_group_links = lengths_to_offsets(
        np.diff(a_groups.bounds) * np.diff(b_groups.bounds)
    )[group_bounds]
    sizes = map(
        np.diff,
        (a.text_bounds, b.text_bounds, group_bounds, link_bounds, n_group_links),
    )
    return pa.record_batch(
        [batch["doc_id"], *sizes, _format_groups(a, b, a_groups, b_groups), links],
        schema=_ALIGNMENT_SCHEMA,
    )


def _format_groups(
    a: _TokenizedBatch, b: _TokenizedBatch, a_groups: Csr, b_groups: Csr
) -> pa.Array:
    """Format each text's groups as a string, interleaving the A and B token ids group by group."""
    ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    ids[a_groups.columns + b_groups.bounds[a_groups.rows()]] = a.ids
    ids[b_groups.columns + a_groups.bounds[b_groups.rows() + 1]] = b.ids
    delimiter_idx = np.full(len(ids), _DELIMITERS.index(","), np.int8)
    text_bounds = a.text_bounds + b.text_bounds
    delimiter_idx[a_groups.bounds[1:] + b_groups.bounds[:-1] - 1] = _DELIMITERS.index(
        "|"
    )
    delimiter_idx[a_groups.bounds[1:] + b_groups.bounds[1:] - 1] = _DELIMITERS.index(
        ";"
    )
    delimiter_idx[text_bounds[text_bounds > 0] - 1] = _DELIMITERS.index("")
    id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length()).take(
        ids * len(_DELIMITERS) + delimiter_idx
    )
    return pc.binary_join(pa.LargeListArray.from_arrays(text_bounds, id_strings), "")


@lru_cache
def _build_id_strings(n_bits: int) -> pa.Array:
    return pa.array(
        f"{token_id}{delimiter}"
        for token_id in range(2**n_bits)
        for delimiter in _DELIMITERS
    )


def _unpack_links(
    links: pa.Array, pair_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``links`` into a flat array of id pairs and each row's offsets into it."""
    bounds = (
        lengths_to_offsets(pc.binary_length(links).to_numpy()) // pair_type.itemsize
    )
    return np.frombuffer(b"".join(links.to_pylist()), pair_type), bounds


def _rebatch_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate ``arrays`` into batches of about ``LINKS_PER_COUNT_BATCH`` values."""
    buffer: list[np.ndarray] = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= LINKS_PER_COUNT_BATCH:
            yield np.concatenate(buffer)
            buffer.clear()
    if buffer:
        yield np.concatenate(buffer)


def _compute_link_support(
    batch: pa.RecordBatch,
    pair_type: np.dtype,
    common_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.RecordBatch:
    """Sum each row's support over its links in ``common_pairs``, and list the pairs of its other links as ``rare``."""
    pairs, bounds = _unpack_links(batch["links"], pair_type)
    encoded = pa.array(pairs).dictionary_encode()
    lookup_idx = np.minimum(
        np.searchsorted(common_pairs, encoded.dictionary.to_numpy()),
        len(common_pairs) - 1,
    )[encoded.indices.to_numpy()]
    is_common = common_pairs[lookup_idx] == pairs
    sums = (
        np.diff(lengths_to_offsets(metric[lookup_idx] * is_common)[bounds])
        for metric in (is_best, counts)
    )
    rare_pairs = pa.ListArray.from_arrays(
        lengths_to_offsets(~is_common)[bounds], pairs[~is_common].astype(np.int64)
    )
    return pa.record_batch([batch["row_no"], *sums, rare_pairs], schema=_SUPPORT_SCHEMA)
