"""Detect and collapse periodic runs in text, such as a phrase repeated by a text generator.

The search uses internal pattern matching. A run of period ``p`` that spans three periods contains an aligned block of
``2^k <= p < 2^(k+1)`` words and a copy of it ``p`` words later. Each aligned block is therefore looked up in the
adjacent window: the suffixes starting with it form a suffix array interval, and a wavelet tree answers successor
queries on that interval. A window is no wider than its block, so the occurrences form an arithmetic progression that
two queries determine. At most three of its terms can be a minimal period, and those are extended in both directions.

Beyond building the suffix array, ``n`` words take O(n log n) time regardless of the periods. No shuffle is required.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.errors import SettingsError
from tillwise.llm.documents import doc_id, text_bytes
from tillwise.llm.suffix_array import build_lcp_array, build_suffix_array
from tillwise.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
)
from tillwise.llm.wavelet_tree import WaveletTree

COMPARISONS_PER_STEP = 1 << 20

_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_dropped_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)


@dataclass(frozen=True)
class RunLimits:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_periods`` periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_periods < 3:
            raise SettingsError(
                "a run needs at least one word and at least three periods"
            )


DEFAULT_RUN_LIMITS = RunLimits()


class _Progressions(NamedTuple):
    """Blocks with matches in their window at distances ``first``, ``first + step``, ... up to ``stop`` (exclusive).

    ``step`` is 0 for a block with a single match.
    """

    start: np.ndarray
    size: np.ndarray
    first: np.ndarray
    step: np.ndarray
    stop: np.ndarray


def find_runs(docs: DataFrame, limits: RunLimits = DEFAULT_RUN_LIMITS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped_words``, ``runs`` and ``collapsed`` for each row of ``docs``.

    A run is a maximal span in which words ``period`` apart match exactly, with no smaller period. Runs are sorted by
    ``start`` (a zero-based word index), then by period, and may overlap or nest. ``collapsed`` drops the words after
    the first period of each run and joins the rest with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Texts are never truncated. Rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    """

    def process_batches(batches: Batches) -> Batches:
        return (_find_runs_in_batch(batch, limits) for batch in slice_batches(batches))

    return map_batches(
        docs.select(doc_id(), text_bytes()), process_batches, _RESULT_SCHEMA
    )


def find_maximal_runs(
    symbols: np.ndarray, limits: RunLimits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and periods of all runs, sorted by start and period. The last symbol must be unique."""
    start, size, period = _candidate_periods(symbols, _match_blocks(symbols, limits))
    # Extend only the first block in each run, so no span is compared twice at the same block size.
    left_length = _match_lengths(symbols, start - 1, period, size, direction=-1)
    start, size, period, left_length = (
        column[left_length < size] for column in (start, size, period, left_length)
    )
    right_length = _match_lengths(
        symbols, start + size, period, np.full(len(start), len(symbols))
    )
    start, end = start - left_length, start + size + period + right_length

    # Deduplicate spans that were also found at multiples of their minimal period.
    valid_idx = np.flatnonzero(
        end - start >= np.maximum(limits.min_words, limits.min_periods * period)
    )
    run_idx = valid_idx[
        np.lexsort((period[valid_idx], end[valid_idx], start[valid_idx]))
    ]
    run_idx = run_idx[run_start_mask(start[run_idx], end[run_idx])]
    run_idx = run_idx[np.lexsort((period[run_idx], start[run_idx]))]
    return start[run_idx], end[run_idx], period[run_idx]


def _match_blocks(symbols: np.ndarray, limits: RunLimits) -> _Progressions:
    """Find matches for aligned blocks of each size at distances in ``[size, 2 * size)``.

    The smallest blocks are also matched at shorter distances, since a short-period run is long enough to contain them.
    """
    min_size = 1 << ((limits.min_words + 2) // 3).bit_length() - 1
    suffixes = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffixes), 0)
    # Prune suffixes whose first block is unique, since they can be neither a query nor a match.
    is_repeated = np.maximum(lcp[:-1], lcp[1:]) >= min_size
    suffixes, lcp = suffixes[is_repeated], np.append(lcp[:-1][is_repeated], 0)

    sizes = (
        min_size << level for level in range((int(lcp.max()) // min_size).bit_length())
    )
    windows = [(min_size, 1, min_size), *((size, size, 2 * size) for size in sizes)]
    queries = []
    for size, min_dist, stop in windows:
        bounds = np.flatnonzero(lcp < size)
        ranks = np.flatnonzero(
            (suffixes % size == 0) & (np.maximum(lcp[:-1], lcp[1:]) >= size)
        )
        idx = np.searchsorted(bounds, ranks, "right")
        queries.append(
            np.stack(
                np.broadcast_arrays(
                    suffixes[ranks], size, bounds[idx - 1], bounds[idx], min_dist, stop
                )
            )
        )
    start, size, low, high, min_dist, stop = np.concatenate(queries, axis=1)

    tree = WaveletTree(suffixes)
    first = tree.successor(low, high, start + min_dist) - start
    start, size, low, high, first, stop = (
        column[first < stop] for column in (start, size, low, high, first, stop)
    )
    second = tree.successor(low, high, start + first + 1) - start
    return _Progressions(
        start, size, first, np.where(second < stop, second - first, 0), stop
    )


def _candidate_periods(symbols: np.ndarray, matches: _Progressions) -> np.ndarray:
    """Return stacked rows of block starts, block sizes and match distances that could be a run's minimal period.

    With multiple matches, the block and its matches each lie in a span with period ``step``. A run with a longer period
    must extend past an end of both spans, so that period is the distance between their starts or between their ends.
    """
    start, size, first, step, stop = (column[matches.step > 0] for column in matches)

    def measure_extension(origin: np.ndarray, direction: int) -> np.ndarray:
        # Beyond this limit, the two spans either coincide or end outside the window.
        return _match_lengths(symbols, origin, step, 5 * size, direction)

    start_distance = (
        first
        + measure_extension(start - 1, -1)
        - measure_extension(start + first - 1, -1)
    )
    end_distance = (
        first + measure_extension(start + first, 1) - measure_extension(start, 1)
    )
    candidates = [np.stack([matches.start, matches.size, matches.first])]
    for period in (start_distance, end_distance):
        in_progression = (
            (first < period) & (period < stop) & ((period - first) % step == 0)
        )
        block_start, block_size, distance = terms = np.stack([start, size, period])[
            :, in_progression
        ]
        # Verify each match, since a progression may end before its window does.
        candidates.append(
            terms[
                :,
                _match_lengths(symbols, block_start, distance, block_size)
                == block_size,
            ]
        )
    return np.concatenate(candidates, axis=1)


def _match_lengths(
    symbols: np.ndarray,
    origin: np.ndarray,
    distance: np.ndarray,
    limit: np.ndarray,
    direction: int = 1,
) -> np.ndarray:
    """Count consecutive symbols from ``origin``, up to ``limit``, that equal the symbol ``distance`` to their right."""
    lengths = np.zeros(len(origin), np.int64)
    pending, width = np.arange(len(origin)), 1
    while len(pending):
        positions = (origin[pending] + direction * lengths[pending])[
            :, None
        ] + direction * np.arange(width)
        # Position -1 wraps to the last symbol, a unique sentinel.
        equal = symbols.take(positions, mode="wrap") == symbols.take(
            positions + distance[pending, None], mode="wrap"
        )
        all_equal = equal.all(axis=1)
        lengths[pending] += np.where(all_equal, width, equal.argmin(axis=1))
        pending = pending[all_equal & (lengths[pending] < limit[pending])]
        width = min(2 * width, 1 + COMPARISONS_PER_STEP // (1 + len(pending)))
    return np.minimum(lengths, limit)


def _find_runs_in_batch(batch: pa.RecordBatch, limits: RunLimits) -> pa.RecordBatch:
    """Search a batch of texts as one sequence, giving each text a disjoint alphabet and a unique end sentinel."""
    tokens = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_doc_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(word_doc_idx, minlength=len(batch))
    word_offsets = lengths_to_offsets(n_words)
    symbol_offsets = lengths_to_offsets(n_words + 1)
    symbols = word_doc_idx * len(words) + words.dictionary_encode().indices.to_numpy()
    start, end, period = find_maximal_runs(
        np.insert(symbols, word_offsets[1:], -1 - np.arange(len(batch))), limits
    )

    run_offsets = np.searchsorted(start, symbol_offsets)
    doc_idx = np.repeat(np.arange(len(batch)), np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start - symbol_offsets[doc_idx], end - start, period], fields=list(_RUN_TYPE)
    )

    n_starts, n_ends = (
        np.bincount(pos - doc_idx, minlength=len(words) + 1)
        for pos in (start + period, end)
    )
    keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
    output_offsets = lengths_to_offsets(keep_mask)[word_offsets]
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(output_offsets, words.filter(keep_mask)), " "
    )
    columns = [
        batch["doc_id"],
        n_words,
        n_words - np.diff(output_offsets),
        pa.ListArray.from_arrays(run_offsets, runs),
    ]
    return pa.record_batch([*columns, collapsed], schema=_RESULT_SCHEMA)
