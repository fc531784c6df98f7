"""Tests for suffix arrays and the repetition filter against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)
from tillwise.llm.queries import repetition_quality
from tillwise.llm.queries_sql import BASE_QUALITY_MEASURES_SQL
from tillwise.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    evaluate_repetition,
)
from tillwise.llm.suffix_array import find_longest_maximal_repeats, build_suffix_array


def words_in_repeated_windows(words, width):
    windows = list(zip(*(words[start:] for start in range(width))))
    counts = Counter(windows)
    return {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(width)
    }


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=24))
def test_suffix_array_and_maximal_repeats_match_brute_force(values):
    symbols = [*values, 9]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )

    def is_maximal(start, length):
        occurrences = [
            i
            for i in range(len(values))
            if symbols[i : i + length] == symbols[start : start + length]
        ]
        return (
            len({symbols[i - 1] for i in occurrences}) > 1
            and len({symbols[i + length] for i in occurrences}) > 1
        )

    expected = [
        max(
            (
                length
                for length in range(2, len(symbols) - start)
                if is_maximal(start, length)
            ),
            default=0,
        )
        for start in range(len(symbols))
    ]
    assert find_longest_maximal_repeats(np.array(symbols), 2).tolist() == expected


def test_metrics_match_ngram_counts_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    rows = [(100 + n, " ".join(rng.choices("abc", k=n))) for n in range(60)]
    rows += [*EDGE_CASE_DOCUMENTS, (9, "ha " * 50_000)]

    def compute_expected_metrics(doc_id, text):
        words = (text or "").encode().split()
        covered_counts = (
            len(words_in_repeated_windows(words, width)) for width in (3, 5)
        )
        return (
            doc_id,
            len(words),
            sum(len(word.decode()) for word in words),
            *covered_counts,
        )

    metrics_df = evaluate_repetition(table(spark, rows), RepetitionLimits(min_repeat=5))
    columns = ("doc_id", "n_words", "word_chars", "n_repeat_words", "n_covered_words")
    assert collect_sorted_tuples(metrics_df, *columns) == in_order(
        compute_expected_metrics(*row) for row in rows
    )


def test_documents_pass_at_each_threshold_and_fail_beyond_it(spark):
    def make_text_with_repeat(n_repeated, n_words):
        return f"{generate_text(n_repeated, 1)} {generate_text(n_words - 2 * n_repeated, 2)} {generate_text(n_repeated, 1)}"

    texts = [
        generate_text(50, 0),
        generate_text(49, 0),
        *(make_text_with_repeat(n, 200) for n in (35, 36, 50, 51)),
    ]
    texts += [
        make_text_with_repeat(100, 1000),
        make_text_with_repeat(101, 1000),
        "a <b>\n \na <b>\n \na <b> \nc\na <b>",
    ]
    rows = collect_by_key(evaluate_repetition(table(spark, enumerate(texts))), "doc_id")
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id]["base_failed"]] == [
        1,
        5,
        8,
    ]
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id]["kept"]] == [0, 2, 6]
    assert rows[2]["repeat_spans"] == [
        {"start": 0, "end": 35},
        {"start": 165, "end": 200},
    ]
    assert (
        rows[7]["longest_repeat"],
        rows[8]["n_dup_lines"],
        rows[8]["n_symbols"],
    ) == (101, 2, 8)


def test_filter_preserves_schema_and_evaluates_udf_once(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (n, "extra") for n in (-(2**63), 7, 7, 8, 8, 2**62 + 1, None)
    ]
    assert evaluate_repetition(table(spark, [])).collect() == []


def test_query_matches_sql_and_retains_clean_documents(spark, sample_dir):
    metrics_df = repetition_quality(spark, sample_dir)
    expected = run_duckdb_query(sample_dir, BASE_QUALITY_MEASURES_SQL)
    assert_same_rows(collect_rows(metrics_df.select(*expected[0])), expected)
    clean_df = metrics_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).filter("quality = 1")
    assert (
        clean_df.filter("NOT base_failed").selectExpr("avg(int(kept))").first()[0]
        > 0.99
    )
