"""Corpus-wide deduplication of lines and passages, by grouping on the digests of normalised text units.

Every line is a unit. Its first occurrence is kept and all others are removed, regardless of what else the texts share.

Line matching misses a passage pasted into the middle of a line. Passage matching, which is optional and reported
separately, therefore treats each long sliding window of words as a second kind of unit. One window per word is too
many to shuffle, so windows are first grouped into runs: each window's anchor is its lowest-hash shorter n-gram, and
consecutive windows with the same anchor form a run. Identical windows have identical anchors, so a run that matches an
earlier one is entirely duplicate, and a run with a unique anchor contains no duplicates. Windows are compared
individually, in a second grouping pass, only where different runs share an anchor, at the ends of shared passages.

Each task deduplicates locally where it can and emits one occurrence per anchor. Even a line found in a third of all
documents therefore reaches the global grouping only once per batch. A very short line is emitted for as many documents
in a batch as are needed to reach ``min_documents``, so the frequency check is exact across the corpus.
"""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillwise.errors import SettingsError
from tillwise.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_REGEX,
    doc_id,
    key_columns,
    text_bytes,
)
from tillwise.llm.keyed_rows import KeyedRows
from tillwise.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    ship_package,
    merge_spans,
)
from tillwise.sources.tables import staged

# Word offset stride between documents; larger than the word count of any text Spark can hold.
_WORDS_APART = 2**32

_OCCURRENCES_SCHEMA = pa.schema(
    dict.fromkeys(("anchor", "digest", *DOC_KEY_COLUMNS, "start", "end"), pa.int64())
    | dict.fromkeys(("is_line", "contested", "settled"), pa.bool_())
)
_DEDUPED_TEXT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "n_removed_chars": pa.int64(),
        "removed_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "unit": pa.string()})
        ),
        "n_line_words": pa.int64(),
    }
)
# During removal, each word is marked "l" (duplicate line), "p" (duplicate passage) or " " (kept).
_STRETCH = re.compile(rb"[lp]+")
_PIECE = re.compile(rb"(?P<line>l+)|(?P<passage>p+)")


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line and passage deduplication. Lengths are in words.

    By default, every later copy of a line is removed. Raise ``min_words`` to keep coincidental matches: a shorter line
    found in fewer than ``min_documents`` documents is kept once in each, unless it is next to another duplicate line.

    Unless ``lines_only`` is set, duplicate passages of at least ``passage_words`` are also removed in full, wherever
    they start. ``anchor_words`` only balances the work between the two grouping passes and never affects the result.
    """

    min_words: int = 1
    passage_words: int = 50
    anchor_words: int = 20
    min_documents: int = 5
    lines_only: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.passage_words:
            raise SettingsError("needs 1 <= anchor_words <= passage_words")


DEFAULT_LINE_DEDUP_CONFIG = LineDedupConfig()


def find_repeats(
    docs: DataFrame, repeats: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text``, and details of what was removed.

    Matching ignores case, whitespace and Unicode composition. The first occurrence in the document with the lowest id
    is kept. ``removed_spans`` holds 0-based, end-exclusive code point offsets into the original text, with totals in
    ``n_removed_words`` and ``n_removed_chars``. A span's ``unit`` is ``line`` for duplicate lines, whose words are
    counted in ``n_line_words``, and ``passage`` for any other removed text.

    Null and blank texts are returned unchanged, and long texts are searched in full. Null ids sort last. Rows with the
    same id and text are treated as one document and all get the same result.
    """
    return _deduplicate_document_text(docs.select(doc_id(), "text"), repeats).select(
        "document.doc_id", *_DEDUPED_TEXT_SCHEMA.names
    )


def remove_repeats(
    docs: DataFrame, repeats: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeats``, keeping all columns and dropping rows with every word removed."""
    remaining = _deduplicate_document_text(docs, repeats).where(
        (F.col("n_removed_words") == 0) | (F.col("text") != "")
    )
    return remaining.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _deduplicate_document_text(docs: DataFrame, repeats: LineDedupConfig) -> DataFrame:
    @F.arrow_udf(from_arrow_schema(_DEDUPED_TEXT_SCHEMA))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            _remove_duplicate_spans(text, units.values)
            for text, units in zip(texts, spans, strict=True)
        ]
        return rows_to_batch(rows, _DEDUPED_TEXT_SCHEMA).to_struct_array()

    ship_package(docs.sparkSession)
    original_text = F.col("document.text").cast("string")
    # Send only texts with duplicates to Python. Marking the UDF nondeterministic stops later filters from rerunning it.
    result = remove_spans.asNondeterministic()(
        F.when(F.col("spans").isNotNull(), F.make_valid_utf8(original_text)), "spans"
    )
    return (
        _with_repeated_spans(docs, repeats)
        .select("document", result.alias("result"))
        .select("document", "result.*")
        .withColumn("text", F.coalesce("text", original_text))
    )


def _with_repeated_spans(docs: DataFrame, repeats: LineDedupConfig) -> DataFrame:
    """Return each row as a ``document`` struct with the word ``spans`` of its duplicate units, or null if none."""
    texts = docs.select(*key_columns(), text_bytes())
    runs = staged(
        _find_duplicate_spans(texts, _extract_lines_and_runs, repeats), "repeated-runs"
    )
    docs_with_runs = KeyedRows.of(docs).joined(runs, "left")
    if repeats.lines_only:
        return docs_with_runs.rows.select("document", F.col("repeated").alias("spans"))

    # Catalyst does not prune fields through a lambda, so both consumers of ``docs_with_runs`` reuse the same shuffle.
    text = F.transform(F.array("document"), lambda row: row["text"])[0]
    unresolved_docs = (
        docs_with_runs.rows.where(F.size("unsure") > 0)
        .withColumn("text", text)
        .select(*DOC_KEY_COLUMNS, text_bytes(), "unsure")
    )
    windows = _find_duplicate_spans(unresolved_docs, _extract_windows, repeats).select(
        *DOC_KEY_COLUMNS, F.col("repeated").alias("windows")
    )
    spans = F.flatten(F.array_compact(F.array("repeated", "windows")))
    return docs_with_runs.joined(windows, "left").rows.select(
        "document", F.when(F.size(spans) > 0, spans).alias("spans")
    )


def _find_duplicate_spans(
    texts: DataFrame, find_units: Callable[..., np.ndarray], repeats: LineDedupConfig
) -> DataFrame:
    """Return each document's duplicate spans as ``repeated`` and its remaining contested spans as ``unsure``.

    A unit is contested if it shares its anchor with a different unit. Documents with neither kind of span are omitted.
    A duplicate span is flagged ``by_chance`` if it is a line below both ``min_words`` and ``min_documents``.
    """
    occurrences = map_batches(
        texts,
        partial(_emit_occurrences, find_units=find_units, repeats=repeats),
        _OCCURRENCES_SCHEMA,
    )
    # This ordering lets all the window functions share one sort.
    anchor_window = Window.partitionBy("anchor").orderBy(
        "digest", *DOC_KEY_COLUMNS, "start"
    )
    full_anchor_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_multiple_digests = F.min("digest").over(full_anchor_window) != F.max(
        "digest"
    ).over(full_anchor_window)
    unit_window = Window.partitionBy("anchor", "digest")
    is_rare = F.max("copy_no").over(unit_window) < repeats.min_documents
    is_short_line = F.col("is_line") & (
        F.col("end") - F.col("start") < repeats.min_words
    )
    is_duplicate = F.col("repeated")
    return (
        occurrences.withColumn(
            "has_rival",
            F.max("contested").over(full_anchor_window) | has_multiple_digests,
        )
        .withColumn(
            "copy_no",
            F.dense_rank().over(unit_window.orderBy(*DOC_KEY_COLUMNS, "start")),
        )
        .withColumn("by_chance", ~F.col("settled") & is_short_line & is_rare)
        .withColumn(
            "repeated",
            F.when(F.col("settled"), ~F.col("contested")).otherwise(
                F.col("copy_no") > 1
            ),
        )
        .where(is_duplicate | F.col("has_rival"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(
                F.when(is_duplicate, F.struct("start", "end", "is_line", "by_chance"))
            ).alias("repeated"),
            F.collect_set(F.when(~is_duplicate, F.struct("start", "end"))).alias(
                "unsure"
            ),
        )
    )


def _emit_occurrences(
    batches: Batches, find_units: Callable[..., np.ndarray], repeats: LineDedupConfig
) -> Batches:
    """Emit one candidate unit per anchor per batch, and the rest as ``settled``: either ``contested`` or duplicate.

    A very short line is emitted once for each of its first ``min_documents`` documents, so it can be counted globally.
    """
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in DOC_KEY_COLUMNS])
        keys, row_idx = np.unique(keys, axis=0, return_index=True)
        arg_columns = batch.drop_columns(DOC_KEY_COLUMNS).columns
        units = [
            find_units(*(column[i].as_py() for column in arg_columns), repeats)
            for i in row_idx
        ]
        doc_idx = np.repeat(
            np.arange(len(keys)), [len(doc_units) for doc_units in units]
        )
        units = np.concatenate(units)
        order = np.lexsort((units[:, 1], units[:, 0]))
        doc_idx, (anchors, digests, starts, ends, is_line) = (
            doc_idx[order],
            units[order].T,
        )
        is_line = is_line.astype(bool)

        is_new_unit = run_start_mask(anchors, digests)
        is_new_anchor = run_start_mask(anchors)
        is_anchor_collision = is_new_unit & ~is_new_anchor
        is_first_in_doc = run_start_mask(anchors, digests, doc_idx)
        running_doc_count = np.cumsum(is_first_in_doc)
        n_earlier_docs = running_doc_count - np.maximum.accumulate(
            running_doc_count * is_new_unit
        )
        needs_count = (
            is_first_in_doc
            & (n_earlier_docs < repeats.min_documents)
            & is_line
            & (ends - starts < repeats.min_words)
        )
        is_candidate = is_new_anchor | needs_count
        is_duplicate = ~is_new_unit & ~needs_count
        contested = np.isin(anchors[is_candidate], anchors[is_anchor_collision])
        candidate_columns = [
            anchors[is_candidate],
            digests[is_candidate],
            *keys[doc_idx[is_candidate]].T,
            starts[is_candidate],
            ends[is_candidate],
        ]
        yield pa.record_batch(
            [
                *candidate_columns,
                is_line[is_candidate],
                contested,
                np.zeros_like(contested),
            ],
            schema=_OCCURRENCES_SCHEMA,
        )
        yield _build_resolved_batch(
            keys[doc_idx[is_anchor_collision]],
            starts[is_anchor_collision],
            ends[is_anchor_collision],
            is_line=False,
            contested=True,
        )

        for line_flag in (True, False):
            mask = is_duplicate & (is_line == line_flag)
            merged_starts, merged_ends = merge_spans(
                *(
                    doc_idx[mask] * _WORDS_APART + offsets[mask]
                    for offsets in (starts, ends)
                )
            )
            merged_doc_idx, merged_starts = np.divmod(merged_starts, _WORDS_APART)
            yield _build_resolved_batch(
                keys[merged_doc_idx],
                merged_starts,
                merged_ends % _WORDS_APART,
                is_line=line_flag,
                contested=False,
            )


def _build_resolved_batch(
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_line: bool,
    contested: bool,
) -> pa.RecordBatch:
    """Build a batch of ``settled`` spans, using the document key as anchor and digest to spread them across tasks."""
    place, variant = keys.T
    flags = (np.full(len(keys), flag) for flag in (is_line, contested, True))
    return pa.record_batch(
        [variant, place, place, variant, starts, ends, *flags],
        schema=_OCCURRENCES_SCHEMA,
    )


def _extract_lines_and_runs(text: bytes, repeats: LineDedupConfig) -> np.ndarray:
    """Return the units for the first grouping pass: every non-blank line and every run of windows."""
    word_hashes, line_bounds = _hash_normalised_words(text)
    lines = _hash_spans(word_hashes, line_bounds[:-1], line_bounds[1:], is_line=True)
    if repeats.lines_only or len(word_hashes) < repeats.passage_words:
        return lines
    prefix_sums = np.cumsum(np.append(np.uint64(0), word_hashes))
    ngram_hashes = (
        prefix_sums[repeats.anchor_words :] - prefix_sums[: -repeats.anchor_words]
    )
    min_offsets = sliding_window_view(
        ngram_hashes, repeats.passage_words - repeats.anchor_words + 1
    ).argmin(axis=1)
    anchor_idx = min_offsets + np.arange(len(min_offsets))
    run_bounds = np.append(np.flatnonzero(run_start_mask(anchor_idx)), len(anchor_idx))
    runs = _hash_spans(
        word_hashes, run_bounds[:-1], run_bounds[1:] + repeats.passage_words - 1
    )
    runs[:, 0] = ngram_hashes[anchor_idx[run_bounds[:-1]]].view(np.int64)
    return np.concatenate([lines, runs])


def _extract_windows(
    text: bytes, runs: list[dict[str, int]], repeats: LineDedupConfig
) -> np.ndarray:
    """Return the units for the second grouping pass: every window in ``runs``."""
    ranges = [
        np.arange(run["start"], run["end"] - repeats.passage_words + 1) for run in runs
    ]
    starts = np.sort(np.concatenate(ranges))
    return _hash_spans(
        _hash_normalised_words(text)[0], starts, starts + repeats.passage_words
    )


def _hash_normalised_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalised word, and the word offsets of each line's start and the last line's end."""
    lines = [
        line.split()
        for line in unicodedata.normalize("NFC", text.decode())
        .casefold()
        .encode()
        .split(b"\n")
    ]
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64
    )
    return word_hashes, lengths_to_offsets([len(line) for line in lines if line])


def _hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_line: bool = False
) -> np.ndarray:
    """Return (anchor, digest, start, end, is_line) per word span. Anchor and digest are the two halves of its hash."""
    view = memoryview(word_hashes)
    span_hashes = [
        xxh3_128_digest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    hash_halves = np.frombuffer(b"".join(span_hashes), np.int64).reshape(-1, 2)
    return np.column_stack([hash_halves, starts, ends, np.full(len(starts), is_line)])


def _remove_duplicate_spans(
    text_scalar: pa.Scalar, units: pa.StructArray | None
) -> tuple:
    """Remove duplicate spans and return a ``_DEDUPED_TEXT_SCHEMA`` row, with null text if nothing is removed."""
    marks = _mark_duplicate_words(units) if units else b""
    if not marks.strip():
        return None, 0, 0, [], 0
    text, spans = text_scalar.as_py(), []
    word_spans = [word.span() for word in WORD_REGEX.finditer(text)]
    for duplicate_match in _STRETCH.finditer(marks):
        start, end = _char_span(text, word_spans, *duplicate_match.span())
        segments = list(_PIECE.finditer(marks, *duplicate_match.span()))
        segment_spans = pairwise(
            [start, *(word_spans[segment.start()][0] for segment in segments[1:]), end]
        )
        spans += [
            (*span, segment.lastgroup)
            for span, segment in zip(segment_spans, segments, strict=True)
        ]
    bounds = [0, *chain.from_iterable(span[:2] for span in spans), len(text)]
    deduped_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        deduped_text,
        len(marks) - marks.count(b" "),
        len(text) - len(deduped_text),
        spans,
        marks.count(b"l"),
    )


def _mark_duplicate_words(units: pa.StructArray) -> bytes:
    """Return one mark per word, up to the last duplicate word. Isolated ``by_chance`` lines are not marked as lines."""
    starts, ends, is_line, by_chance = (
        field.to_numpy(zero_copy_only=False) for field in units.flatten()
    )
    marks = np.full(ends.max(), b" ")
    exempt_spans = set(zip(starts[by_chance], ends[by_chance], strict=True))
    for start, end in zip(starts[~is_line], ends[~is_line], strict=True):
        marks[start:end] = b"p"
    for start, end in (
        set(zip(*merge_spans(starts[is_line], ends[is_line]), strict=True))
        - exempt_spans
    ):
        marks[start:end] = b"l"
    return marks.tobytes()


def _char_span(
    text: str, word_spans: list[tuple[int, int]], start_word: int, end_word: int
) -> tuple[int, int]:
    """Return the character offsets to remove for a range of words, including adjacent whitespace.

    Whitespace is kept on the side with more line breaks. At the start or end of the text, both sides are removed.
    """
    start = word_spans[start_word][0]
    end = word_spans[end_word - 1][1]
    prev_end = word_spans[start_word - 1][1] if start_word else 0
    next_start = word_spans[end_word][0] if end_word < len(word_spans) else len(text)
    if start_word == 0 or end_word == len(word_spans):
        return prev_end, next_start
    return (
        (prev_end, end)
        if text.count("\n", end, next_start) > text.count("\n", prev_end, start)
        else (start, next_start)
    )
