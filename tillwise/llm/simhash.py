"""Near-duplicate detection using a self-join on a binary trie of SimHash fingerprints.

Identical fingerprints are first deduplicated into one leaf, so exact duplicates cost no more than one document. Two
fingerprints within Hamming distance ``d`` must match on at least one of any ``d + 1`` disjoint bit blocks. Fingerprints
are therefore partitioned into subtries by the value of each block, and tasks self-join each subtrie. This finds every
match without materializing the full list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.errors import SettingsError
from tillwise.functions.columns import lookup
from tillwise.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    union_find,
)
from tillwise.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    key_columns,
    look_up,
    row_no,
    text_bytes,
)
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    rebatch_by_group,
)
from tillwise.operators.bounded import (
    broadcast_if_small,
    collect_at_most,
    hint_sort_merge_join,
)
from tillwise.sources.tables import staged

N_BITS = 64
HASH_SEED = 42
PAIRS_PER_STEP = 50_000

_SUBTRIE_KEY_COLUMNS = ["mask", "prefix"]
_SIGNATURES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", *DOC_KEY_COLUMNS, "fingerprint"), pa.int64())
)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` is the shingle size in words, and ``max_distance`` is the largest Hamming distance that counts as
    a match. ``leaves_per_subtrie`` and ``links_per_task`` limit task memory and never affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    leaves_per_subtrie: int = 100_000
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.leaves_per_subtrie < 2**self.max_distance
        ):
            raise SettingsError(
                "needs shingle_words >= 1, max_distance >= 0 and leaves_per_subtrie >= 2^max_distance"
            )


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def group_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Matches are grouped transitively. Only ASCII letters are lowercased. A text shorter than a shingle is treated as one
    shingle, and long texts are never truncated. Null and blank texts have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. Rows with a null ID are also matched, but ``component_id`` is null only if the
    component has no other ID.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), N_BITS // 4, "0"))
    signatures = _compute_signatures(docs, simhash)
    grouped = look_up(
        signatures,
        _find_canonical_documents(signatures, simhash),
        "fingerprint",
        spread_by="row_no",
    )
    return grouped.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing the lowest ID and preserving all columns."""
    canonical_keys = (
        _find_canonical_documents(_compute_signatures(docs, simhash), simhash)
        .select("first.place", "first.variant")
        .distinct()
    )
    return (
        KeyedRows.of(docs)
        .joined(canonical_keys)
        .numbered()
        .filter("repeat_no = 0")
        .select("document.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return each ``fingerprint`` that has a match, with its component's ``root``. Input values must be distinct."""
    leaves = (
        _partition_into_subtries(fingerprints, simhash)
        .repartition(*_SUBTRIE_KEY_COLUMNS)
        .sortWithinPartitions(*_SUBTRIE_KEY_COLUMNS, "fingerprint")
    )
    edges = map_batches(
        leaves,
        partial(_find_spanning_edges, max_distance=simhash.max_distance),
        EDGE_SCHEMA,
    )
    return connected_components(edges, simhash.links_per_task).withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_signatures(docs: DataFrame, simhash: SimHashConfig) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            fingerprints = [
                _compute_fingerprint(text, simhash.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, fingerprints],
                schema=_SIGNATURES_SCHEMA,
            )

    signatures = map_batches(
        docs.select(doc_id(), *key_columns(), text_bytes()),
        fingerprint_batches,
        _SIGNATURES_SCHEMA,
    )
    return staged(signatures.select("*", row_no()), "fingerprints")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _find_canonical_documents(
    signatures: DataFrame, simhash: SimHashConfig
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key and ID of its component's canonical document (``first``)."""
    leaves = staged(
        signatures.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        ),
        "leaves",
    )
    roots = hint_sort_merge_join(link_fingerprints(leaves, simhash))
    canonical_docs = (
        leaves.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    matched = look_up(roots, canonical_docs, "root", spread_by="fingerprint").drop(
        "root"
    )
    return leaves.join(roots, "fingerprint", "left_anti").unionByName(matched)


def _partition_into_subtries(
    fingerprints: DataFrame, simhash: SimHashConfig
) -> DataFrame:
    """Replicate each fingerprint into subtries keyed by a bit ``mask`` and the masked value (``prefix``).

    Any two fingerprints within ``max_distance`` share a subtrie. Oversized subtries are repeatedly split on blocks of
    their remaining bits, which preserves this guarantee, until none exceeds ``leaves_per_subtrie``.
    """
    masks, completed = [0], []
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        child_masks = {
            mask: _refine_mask(mask, simhash.max_distance + 1) for mask in masks
        }
        leaves = pending.select(
            F.explode(lookup(child_masks, "mask")).alias("mask"), "fingerprint"
        )
        leaves = leaves.withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if completed:
            # Deduplicate, since splitting two oversized subtries can produce the same child.
            leaves = staged(leaves.distinct(), "subtries")
        sizes = leaves.groupBy(*_SUBTRIE_KEY_COLUMNS).count()
        oversized = staged(
            sizes.filter(F.col("count") > simhash.leaves_per_subtrie), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, leaves)
        n_masks = sum(map(len, child_masks.values()))
        masks = [
            row.mask
            for row in collect_at_most(oversized.select("mask").distinct(), n_masks)
        ]
        oversized = broadcast_if_small(oversized)
        completed.append(leaves.join(oversized, _SUBTRIE_KEY_COLUMNS, "left_anti"))
        pending = leaves.join(oversized, _SUBTRIE_KEY_COLUMNS, "left_semi")


def _refine_mask(mask: int, n_blocks: int) -> np.ndarray:
    bits = np.int64(1) << np.arange(N_BITS)
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(bits[bits & mask == 0], n_blocks)
        ]
    )


def _find_spanning_edges(batches: Batches, max_distance: int) -> Batches:
    """Yield a spanning forest of the pairs within ``max_distance``, with at most one edge per leaf."""
    for subtries in rebatch_by_group(batches, *_SUBTRIE_KEY_COLUMNS):
        leaves = subtries["fingerprint"].to_numpy()
        starts = np.flatnonzero(
            run_start_mask(
                *(subtries[name].to_numpy() for name in _SUBTRIE_KEY_COLUMNS)
            )
        )
        roots = positions = np.arange(len(leaves))
        for left, right in _find_pairs_within_distance(
            leaves, np.append(starts, len(leaves)), max_distance
        ):
            roots = union_find(roots, left, right)
        is_non_root = roots != positions
        yield pa.record_batch(
            [leaves[is_non_root], leaves[roots[is_non_root]]], schema=EDGE_SCHEMA
        )


def _find_pairs_within_distance(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join each trie and yield the indices of leaf pairs within Hamming distance ``max_distance``.

    Leaves are sorted between consecutive ``offsets``, so each node is a contiguous range that splits into its two
    children. Nodes are traversed in pairs. Taking different branches adds 1 to the distance, and a pair that exceeds
    ``max_distance`` is pruned along with its descendants. Pairs are processed in batches, depth-first to bound memory.
    """
    # Flip the sign bit so that signed order matches lexicographic bit order.
    codes = leaves ^ np.iinfo(np.int64).min
    starts, ends = offsets[:-1], offsets[1:]
    stack = [
        (
            N_BITS - 1,
            np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[
                :, ends - starts > 1
            ],
        )
    ]
    while stack:
        bit, (left, left_end, right, right_end, distances) = stack.pop()
        cumulative_ones = lengths_to_offsets(codes >> bit & 1)
        left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left])
        right_split = right_end - (cumulative_ones[right_end] - cumulative_ones[right])
        pairs = np.hstack(
            [
                [left, left_split, right, right_split, distances],
                [left_split, left_end, right_split, right_end, distances],
                [left, left_split, right_split, right_end, distances + 1],
                [left_split, left_end, right, right_split, distances + 1],
            ]
        )
        left, left_end, right, right_end, distances = pairs
        is_candidate = (
            (distances <= max_distance)
            & (left < left_end)
            & (right < right_end)
            & (left <= right)
        )

        # When both nodes hold a single leaf, a popcount of their XOR replaces the rest of the traversal.
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        should_compare = is_candidate & is_leaf_pair & (left < right)
        is_match = (
            np.bitwise_count(
                (codes[left[should_compare]] ^ codes[right[should_compare]]).view(
                    np.uint64
                )
            )
            <= max_distance
        )
        if is_match.any():
            yield left[should_compare][is_match], right[should_compare][is_match]
        pairs = pairs[:, is_candidate & ~is_leaf_pair]
        stack += [
            (bit - 1, pairs[:, i : i + PAIRS_PER_STEP])
            for i in range(0, pairs.shape[1], PAIRS_PER_STEP)
        ]
