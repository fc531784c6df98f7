"""Pack documents into training sequences in order, choosing split points by dynamic programming.

A sequence may end at a document boundary, at a sentence boundary or at fixed intervals within a long sentence. Splits
minimise total padding plus a penalty for each split within a document. The result is optimal within each batch of
documents. Batches are packed independently, which costs at most one partially filled sequence per thousand.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.errors import SettingsError
from tillwise.llm.shards import SHARD_BYTES, build_ordered_shards, build_shuffled_shards
from tillwise.llm.tasks import Batches, slice_batches, map_batches, lengths_to_offsets
from tillwise.llm.tokenizer import ID_TYPE, TokenizerFile

SENTENCE_END = re.compile(r"""\n|[.!?…。！？]["'”’»)\]]*\s*$""")
SEQUENCES_PER_SHARD = 2**32

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "sequence_tokens",
        ),
        pa.int64(),
    )
    | {"ids": pa.binary()}
)

Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. ``end_id`` is appended to each document. Penalties are measured in padding tokens.

    Splitting a document at a sentence boundary costs ``sentence_cut_penalty``. A sentence may be split every
    ``forced_cut_step`` tokens at a cost of ``forced_cut_penalty``. Each task processes about ``shard_bytes`` of text,
    buffering about ``run_tokens`` tokens at a time. If ``shuffle_seed`` is set, documents are packed in seeded random
    order instead of by id, which separates duplicates and gives every shard its quota of each ``source``.
    """

    sequence_length: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 64
    forced_cut_step: int = 64
    shard_bytes: int = SHARD_BYTES
    run_tokens: int = 2_000_000
    shuffle_seed: int | None = None

    def __post_init__(self) -> None:
        if (
            min(
                self.sequence_length,
                self.forced_cut_step,
                self.shard_bytes,
                self.run_tokens,
            )
            < 1
        ):
            raise SettingsError(
                "sequence_length, forced_cut_step, shard_bytes and run_tokens must be at least 1"
            )


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    packing: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per piece (the part of a document within one sequence).

    Each piece has a ``doc_id``, a ``start`` within the document's ``doc_tokens``, a ``length``, and token ``ids``
    encoded as little-endian uint32. It begins at ``offset`` in ``sequence_id``, whose pieces are contiguous and total
    ``sequence_tokens``. Sequence ids increase monotonically in document order but are not consecutive.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed. Duplicate rows are
    all packed; when ordering by id, they are adjacent and null ids sort last. Ties between splits go to the later
    one, so the output is deterministic.
    """
    ends_sentence = np.zeros(max(tokenizer.n_ids, packing.end_id + 1), bool)
    ends_sentence[: tokenizer.n_ids] = [
        bool(SENTENCE_END.search(token)) for token in tokenizer.spellings()
    ]
    pack = partial(
        _pack_shard, tokenizer=tokenizer, ends_sentence=ends_sentence, packing=packing
    )
    if packing.shuffle_seed is None:
        return map_batches(
            build_ordered_shards(docs, packing.shard_bytes), pack, _PIECES_SCHEMA
        )
    return map_batches(
        build_shuffled_shards(docs, packing.shard_bytes, packing.shuffle_seed),
        pack,
        _PIECES_SCHEMA,
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select the minimum-cost split points from the ascending ``positions``, always including the first and last.

    The optimal cost up to split ``j`` is the minimum, over splits ``i`` within ``capacity`` of it, of
    ``cost[i] + capacity - (positions[j] - positions[i]) + penalties[j]``. Only ``cost[i] + positions[i]`` depends on
    ``i``, so a monotonic queue ordered by that sum keeps the best ``i`` at its head, giving linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, _, predecessors[idx] = queue[0]
        cost = min_cost + capacity + penalties[idx]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[idx] for idx in reversed(split_indices)]


def _pack_shard(
    batches: Batches,
    tokenizer: TokenizerFile,
    ends_sentence: np.ndarray,
    packing: PackingConfig,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    next_sequence_id = first_batch["shard"][0].as_py() * SEQUENCES_PER_SHARD
    for docs in _batch_documents(
        tokenizer.documents(chain([first_batch], batches), packing.end_id),
        packing.run_tokens,
    ):
        doc_ids, doc_tokens = zip(*docs, strict=True)
        token_ids = np.concatenate(doc_tokens)
        doc_offsets = lengths_to_offsets([len(tokens) for tokens in doc_tokens])
        positions, penalties = _find_candidate_splits(
            ends_sentence[token_ids], doc_offsets, packing
        )
        splits = np.array(
            find_optimal_splits(positions, penalties, packing.sequence_length)
        )
        yield from slice_batches(
            [_pieces(doc_ids, token_ids, doc_offsets, splits, next_sequence_id)], "ids"
        )
        next_sequence_id += len(splits) - 1


def _batch_documents(
    documents: Iterable[Document], target_tokens: int
) -> Iterator[list[Document]]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document[1])
        if n_tokens >= target_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _find_candidate_splits(
    ends_sentence: np.ndarray, doc_offsets: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, in ascending order, and their penalties."""
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = packing.sentence_cut_penalty
    # Keep the end id attached to the document's last sentence.
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = min(packing.forced_cut_step, packing.sequence_length)
    for sentence_idx in np.flatnonzero(np.diff(boundaries) > step):
        penalties[
            boundaries[sentence_idx] + step : boundaries[sentence_idx + 1] : step
        ] = packing.forced_cut_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pieces(
    doc_ids: tuple,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    byte_offsets = pa.array(piece_offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
        "start": starts - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": starts - splits[sequence_idx],
        "sequence_tokens": np.diff(splits)[sequence_idx],
        "ids": pa.Array.from_buffers(
            pa.binary(), len(starts), [None, byte_offsets, pa.py_buffer(token_ids)]
        ),
    }
    return pa.record_batch(columns, schema=_PIECES_SCHEMA)
