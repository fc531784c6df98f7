"""Tests for periodic run detection against a brute-force search over all periods."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, in_order, generate_text, table
from tillwise.errors import SettingsError
from tillwise.llm.documents import WORD_REGEX
from tillwise.llm.periodic_runs import RunLimits, find_runs, find_maximal_runs
from tillwise.llm.queries import periodic_runs, summarise_runs
from tillwise.llm.wavelet_tree import NO_SUCCESSOR, WaveletTree
from tillwise.sources.tables import read_table


def brute_force_runs(items, limits=RunLimits()):
    """Return each run as (start, length, period). Periods are tried in ascending order, so the smallest is kept."""
    symbols = np.unique(np.array(items, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(symbols) // limits.min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(limits.min_words, limits.min_periods * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def build_expected_row(doc_id, text):
    words = WORD_REGEX.findall(text or "")
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        len(dropped_indices),
        runs,
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )


def collect_run_results(df):
    return in_order(
        (*row[:3], [tuple(run) for run in row.runs], row.collapsed)
        for row in df.collect()
    )


def generate_nested_repeats(rng, depth):
    """Generate nested repeats over a three-symbol alphabet, truncated at random offsets."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 4))
    pattern = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = pattern * rng.randint(1, max(4, 70 // len(pattern)))
    return (
        repeated[rng.randrange(len(pattern)) :][:900]
        + pattern[: rng.randrange(len(pattern))]
    )


def test_range_successor_matches_linear_scan():
    rng = np.random.default_rng(0)
    for size in (0, 1, 63, 64, 65, 128, 700):
        values = rng.integers(0, 2 * size + 1, size)
        starts, ends = np.sort(rng.integers(0, size + 1, (2, 400)), axis=0)
        lower_bounds = rng.integers(0, 5 * size + 2, 400)
        expected = [
            min(values[lo:hi][values[lo:hi] >= bound], default=NO_SUCCESSOR)
            for lo, hi, bound in zip(starts, ends, lower_bounds)
        ]
        assert (
            WaveletTree(values).successor(starts, ends, lower_bounds).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "limits",
    [RunLimits(), RunLimits(1), RunLimits(10), RunLimits(22), RunLimits(46, 4)],
    ids=str,
)
def test_maximal_runs_match_brute_force(limits):
    rng = random.Random(1)
    fibonacci_words = [[0], [0, 1]]
    while len(fibonacci_words[-1]) < 3000:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    interrupted_runs = [
        ([0] * before + [1] + [0] * after) * 3
        for before in (0, 7, 33, 70)
        for after in (0, 8, 31, 64)
    ]
    for items in [
        [],
        *fibonacci_words,
        *interrupted_runs,
        *(generate_nested_repeats(rng, 3) for _ in range(400)),
    ]:
        starts, ends, periods = find_maximal_runs(np.array([*items, -1]), limits)
        assert list(zip(starts, ends - starts, periods)) == brute_force_runs(
            items, limits
        )


def test_edge_case_documents_and_runs_at_thresholds(spark):
    phrase = generate_text(100, 7)
    texts = [
        "ha " * 23,
        "ha " * 24,
        "ha " * 24,
        "Ha ha\n" * 12,
        f"{phrase}\t" * 3,
        f"{phrase} " * 2 + phrase[:-20],
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*texts, "x " + ("a " * 30 + "b ") * 4 + "y"], start=100),
    ]
    assert collect_run_results(find_runs(table(spark, rows))) == in_order(
        build_expected_row(*row) for row in rows
    )
    assert find_runs(table(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        RunLimits(min_periods=2)


def test_very_long_runs_are_detected_in_full(spark):
    phrase = generate_text(100_001, 8)
    rows = [(1, "go " + "on " * 1_000_000), (2, f"{phrase} " * 3)]
    assert collect_run_results(find_runs(table(spark, rows))) == [
        (1, 1_000_001, 999_999, [(1, 1_000_000, 1)], "go on"),
        (2, 300_003, 200_002, [(0, 300_003, 100_001)], phrase),
    ]


def test_summary_reports_first_run_with_most_repetitions(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, None), (2, "u v w " * 8 + "a b " * 12 + "a " + "c d e f " * 12 + "c d")]
    assert sorted(summarise_runs(find_runs(table(spark, rows))).collect()) == [
        (1, 0, None, None, None, None, sha256_hex(""), sha256_hex(""), 0),
        (
            2,
            3,
            24,
            25,
            2,
            12_500,
            sha256_hex("0,24,3\n24,25,2\n49,50,4\n"),
            sha256_hex("u v w a b c d e f"),
            90,
        ),
    ]


def test_sample_runs_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_run_results(periodic_runs(spark, sample_dir)) == in_order(
        build_expected_row(*row) for row in rows
    )
