"""Task-level NumPy routines for the permutation index: pivot ranking, footrule distances and single-shard search."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.tasks import lengths_to_offsets, run_start_mask

# A pivot index must fit in two bytes, and a permutation position in one.
MAX_PIVOTS, MAX_LENGTH = 2**16, 255
CELLS_PER_STEP = 1 << 21

# Each candidate is packed into one integer that sorts by footrule distance, then by row index.
_ROW_BITS, _NO_CANDIDATE = 32, 2**63 - 1


class Described(NamedTuple):
    """A batch of encoded vectors. Each row holds an id, a permutation of the nearest pivots, and the vector."""

    ids: np.ndarray
    permutations: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Described":
        """Return the selected rows."""
        return Described(*(column[rows] for column in self))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row and cast to float32, which is precise enough for ranking pivots."""
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Return the indices of up to ``length`` nearest pivots per vector, nearest first. Pivots must be normalised."""
    chunk_indices = [
        _smallest_n_indices(-chunk @ pivots.T, length)
        for chunk in _split_into_chunks(normalise_rows(vectors), len(pivots))
    ]
    return np.concatenate(chunk_indices).astype(np.uint16)


def footrule_distances(
    posting_perms: np.ndarray, query_perms: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Return Spearman's footrule distance for every pair of posting and query permutations.

    The distance is the sum of absolute position differences over all pivots. A pivot missing from a permutation takes
    the position just past its end. Positions are converted to weights by counting back from there, so missing pivots
    have weight 0. Since ``|a - b| = a + b - 2 * min(a, b)``, the distance is a constant minus a sum over shared pivots.
    """
    n_queries, length = query_perms.shape
    weights = np.arange(length, 0, -1).astype(np.uint8)
    query_weights = np.zeros((n_pivots, n_queries), np.uint8)
    query_weights[query_perms, np.arange(n_queries)[:, None]] = weights
    posting_weights = np.repeat(weights, n_queries).reshape(length, n_queries)
    overlaps = [
        np.minimum(query_weights.take(chunk, axis=0), posting_weights).sum(
            axis=1, dtype=np.uint16
        )
        for chunk in _split_into_chunks(posting_perms, posting_weights.size)
    ]
    return length * (length + 1) - 2 * np.concatenate(overlaps).astype(np.int64)


class IndexShard:
    """An in-memory shard of postings sorted by id, with an inverted file for each pivot."""

    def __init__(self, postings: Described, n_pivots: int) -> None:
        self._postings = postings
        self._n_pivots = n_pivots
        self._norms = np.linalg.norm(postings.vectors, axis=1)
        self._members = np.argsort(postings.permutations[:, 0], kind="stable")
        self._sizes = np.bincount(postings.permutations[:, 0], minlength=n_pivots)
        self._bounds = lengths_to_offsets(self._sizes)

    def search(
        self, queries: Described, files: pa.ListArray, n_reranked: int, k: int
    ) -> list[np.ndarray]:
        """Return each query's top ``k`` matches as columns of query ids, vector ids and cosine similarities.

        Only the ``n_reranked`` postings with the smallest footrule distance in each query's ``files`` are scored.
        """
        max_candidates = int(
            np.bincount(
                _list_parent_indices(files), self._sizes[files.flatten().to_numpy()]
            ).max(initial=1)
        )
        n_reranked = min(n_reranked, max_candidates)
        batch_size = math.ceil(
            CELLS_PER_STEP
            / max(
                max_candidates,
                n_reranked * queries.vectors.shape[1],
                self._n_pivots / 8,
            )
        )
        results = []
        for start in range(0, len(files), batch_size):
            query_batch = queries.take(slice(start, start + batch_size))
            candidates = self._candidates(
                query_batch, files.slice(start, batch_size), max_candidates
            )
            candidate_rows = np.partition(candidates, n_reranked - 1)[
                :, :n_reranked
            ] % (1 << _ROW_BITS)
            results.append(self._reranked(query_batch, np.sort(candidate_rows), k))
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def needs(self, queries: Described, k: int) -> list[np.ndarray]:
        """Search exhaustively, returning the ``search`` columns plus each match's file and shard-wide footrule rank."""
        ids, permutations, vectors = self._postings
        cosines = normalise_rows(queries.vectors) @ normalise_rows(vectors).T
        nearest = _smallest_n_indices(-cosines, k + 1)
        sort_keys = (
            footrule_distances(permutations, queries.permutations, self._n_pivots).T
            << _ROW_BITS
        )
        sort_keys += np.arange(len(ids))
        ranks = [
            np.searchsorted(np.sort(keys), keys[rows]) + 1
            for keys, rows in zip(sort_keys, nearest, strict=True)
        ]
        query_idx, match_idx = np.nonzero(ids[nearest] != queries.ids[:, None])
        rows = nearest[query_idx, match_idx]
        return [
            queries.ids[query_idx],
            ids[rows],
            cosines[query_idx, rows],
            permutations[rows, 0],
            np.array(ranks)[query_idx, match_idx],
        ]

    def _candidates(
        self, queries: Described, files: pa.ListArray, max_candidates: int
    ) -> np.ndarray:
        """Return a row of packed candidates per query. Each file is compared with all its probing queries at once."""
        query_idx = _list_parent_indices(files)
        pivot_ids = files.flatten().to_numpy()
        offsets = lengths_to_offsets(self._sizes[pivot_ids])[:-1]
        first_column = offsets - offsets[np.searchsorted(query_idx, query_idx)]
        candidates = np.full((len(files), max_candidates), _NO_CANDIDATE)
        pivot_order = np.argsort(pivot_ids)
        for probes in np.split(
            pivot_order, np.flatnonzero(run_start_mask(pivot_ids[pivot_order]))[1:]
        ):
            file_id = pivot_ids[probes[0]]
            query_rows = query_idx[probes]
            posting_rows = self._members[
                self._bounds[file_id] : self._bounds[file_id + 1]
            ]
            distances = footrule_distances(
                self._postings.permutations[posting_rows],
                queries.permutations[query_rows],
                self._n_pivots,
            )
            columns = first_column[probes] + np.arange(len(posting_rows))[:, None]
            candidates[query_rows, columns] = (distances << _ROW_BITS) + posting_rows[
                :, None
            ]
        return candidates

    def _reranked(
        self, queries: Described, candidate_rows: np.ndarray, k: int
    ) -> list[np.ndarray]:
        ids, _, vectors = self._postings
        rows = np.minimum(candidate_rows, len(ids) - 1)
        # Sum row by row so that identical vectors get bit-identical scores regardless of their position.
        dot_products = (vectors[rows] * queries.vectors[:, None]).sum(axis=2)
        cosines = dot_products / (
            self._norms[rows] * np.linalg.norm(queries.vectors, axis=1, keepdims=True)
        )
        cosines[(rows < candidate_rows) | (ids[rows] == queries.ids[:, None])] = -np.inf
        top_k = (
            np.arange(len(rows))[:, None],
            np.argsort(-cosines, kind="stable")[:, :k],
        )
        query_idx, match_idx = np.nonzero(np.isfinite(cosines[top_k]))
        return [
            queries.ids[query_idx],
            ids[rows[top_k][query_idx, match_idx]],
            cosines[top_k][query_idx, match_idx],
        ]


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _split_into_chunks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        rows, max(math.ceil(len(rows) * cells_per_row / CELLS_PER_STEP), 1)
    )


def _smallest_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of the ``n`` smallest values in each row, smallest first."""
    if n >= values.shape[1]:
        return np.argsort(values)
    columns = np.argpartition(values, n)[:, :n]
    return np.take_along_axis(
        columns, np.argsort(np.take_along_axis(values, columns, axis=1)), axis=1
    )
