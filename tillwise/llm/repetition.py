"""Quality filters for repetitive documents, based on a word-level suffix array.

Each document is evaluated independently within its input partition, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.columns import ratio_or_zero
from tillwise.llm.documents import doc_id, text_bytes
from tillwise.llm.suffix_array import find_longest_maximal_repeats
from tillwise.llm.tasks import (
    slice_batches,
    lengths_to_offsets,
    ship_package,
    merge_spans,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64()) | {"repeat_spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Lengths are in words.

    The base rules require at least ``min_words`` and cap the percentage of words in repeated trigrams. Maximal repeats
    of at least ``min_repeat`` words may cover at most ``max_covered_fraction`` of the document, and none may be longer
    than ``max_repeat``.
    """

    min_words: int = 50
    max_window_repeat_pct: int = 50
    min_repeat: int = 10
    max_covered_fraction: float = 0.35
    max_repeat: int = 100


DEFAULT_LIMITS = RepetitionLimits()


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return repetition metrics and filter flags for each row of ``docs``, including duplicate rows and null ids.

    The output has ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    ``repeat_spans`` is the union of all occurrences of maximal repeats, including first and overlapping ones, as
    0-based, end-exclusive word offsets; ``n_covered_words``, ``covered_fraction`` and ``longest_repeat`` summarise it.
    ``base_failed`` and ``kept`` are the filter flags. A value exactly at a limit passes.

    Words are compared without normalisation. A null or empty text gets 0 for every metric and fails the minimum length
    check. Long texts are never truncated.
    """
    return _with_repetition_metrics(docs, limits, doc_id())


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, with all their original columns."""
    return (
        _with_repetition_metrics(docs, limits, F.struct("*").alias("document"))
        .where("kept")
        .select("document.*")
    )


def _with_repetition_metrics(
    docs: DataFrame, limits: RepetitionLimits, passthrough_col: Column
) -> DataFrame:
    @F.arrow_udf(from_arrow_schema(_METRICS_SCHEMA))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_metrics(batch["text"], limits.min_repeat).to_struct_array()
                for batch in slices
            ]
        )

    ship_package(docs.sparkSession)
    n_words = F.col("n_words")
    exceeds_trigram_limit = (
        100 * F.col("n_repeat_words") > limits.max_window_repeat_pct * n_words
    )
    within_coverage_limit = F.col("covered_fraction") <= limits.max_covered_fraction
    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
    metrics = metrics_udf.asNondeterministic()(text_bytes())
    return (
        docs.select(passthrough_col, metrics.alias("measures"))
        .select("*", "measures.*")
        .drop("measures")
        .withColumn("covered_fraction", ratio_or_zero("n_covered_words", n_words))
        .withColumn("base_failed", (n_words < limits.min_words) | exceeds_trigram_limit)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & within_coverage_limit
            & (F.col("longest_repeat") <= limits.max_repeat),
        )
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.RecordBatch:
    """Compute metrics for a batch of texts using one suffix array, giving each text a disjoint range of symbols."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_idx, minlength=len(texts))

    text_offsets = lengths_to_offsets(n_words + 1)
    symbols_per_text = len(words) + 1
    word_symbols = (
        text_idx * symbols_per_text + words.dictionary_encode().indices.to_numpy()
    )
    sentinels = np.arange(len(texts)) * symbols_per_text + len(words)
    symbols = np.insert(word_symbols, np.cumsum(n_words), sentinels)
    repeat_lengths = find_longest_maximal_repeats(
        symbols, min(min_repeat, WINDOW_WORDS)
    )

    n_repeat_words, _ = _compute_coverage(repeat_lengths, WINDOW_WORDS, text_offsets)
    n_covered_words, spans = _compute_coverage(repeat_lengths, min_repeat, text_offsets)
    raw_texts = texts.to_pylist()
    columns = {
        "n_words": n_words,
        "word_chars": np.diff(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())[
                lengths_to_offsets(n_words)
            ]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
        "n_repeat_words": n_repeat_words,
        "n_covered_words": n_covered_words,
        "longest_repeat": np.maximum.reduceat(
            np.where(repeat_lengths >= min_repeat, repeat_lengths, 0), text_offsets[:-1]
        ),
        "repeat_spans": spans,
    }
    return pa.record_batch(columns, schema=_METRICS_SCHEMA)


def _compute_coverage(
    repeat_lengths: np.ndarray, min_length: int, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return, for each text, the count and spans of words covered by repeats of at least ``min_length`` words."""
    repeat_starts = np.flatnonzero(repeat_lengths >= min_length)
    starts, ends = merge_spans(
        repeat_starts, repeat_starts + repeat_lengths[repeat_starts]
    )
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], fields=list(_SPAN_TYPE)
    )
    return np.diff(
        lengths_to_offsets(ends - starts)[span_offsets]
    ), pa.ListArray.from_arrays(span_offsets, spans)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
