"""Test line and passage deduplication against a sequential scan of the corpus."""

import random
import re
import unicodedata

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, get_physical_plan, spark_settings
from tillwise.llm.documents import WORD_REGEX
from tillwise.llm.line_dedup import LineDedupConfig, find_repeats, remove_repeats


def remove_spans(text, spans):
    return "".join(
        char
        for offset, char in enumerate(text)
        if not any(span["start"] <= offset < span["end"] for span in spans)
    )


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(0)
    line_pool = [generate_text(rng.randint(1, 6), seed) for seed in range(150)] + [
        "the hot line"
    ] * 50
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))))
        for doc_id in rng.sample(range(999), 120)
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        actual = collect_by_key(find_repeats(table(spark, rows)), "doc_id")

    seen = set()
    for doc_id, text in sorted(rows):
        new_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(new_lines)
        assert (
            actual[doc_id]["text"]
            == "\n".join(new_lines)
            == remove_spans(text, actual[doc_id]["removed_spans"])
        )


@pytest.mark.parametrize("batch_rows", [1, 1000])
def test_min_words_exempts_only_short_lines_with_low_document_frequency(
    spark, batch_rows
):
    # Each case is (line, number of documents containing it, whether its duplicates are kept).
    cases = [
        (generate_text(9, 1), 30, False),
        (generate_text(4, 2), 2, False),
        ("Menu", 30, False),
        ("Back to top", 5, False),
    ]
    cases += [("Thank you all", 4, True), (f"Note\n{generate_text(5, 3)}", 2, False)]
    rows = [(0, "Yes\nonly here\nYes")]
    expected = {(0, "Yes\nonly here")}
    for line, n_documents, is_exempt in cases:
        for copy_index in range(n_documents):
            doc_id = len(rows)
            rows.append((doc_id, f"before {doc_id}\n{line}\nafter {doc_id}"))
            expected.add(
                rows[doc_id]
                if is_exempt or not copy_index
                else (doc_id, f"before {doc_id}\nafter {doc_id}")
            )
    # Rows with the same id and text count as one document.
    docs = table(spark, rows * 2)
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert collect_sorted_tuples(
            remove_repeats(docs, LineDedupConfig(min_words=4)), "doc_id", "text"
        ) == in_order([*expected] * 2)


def test_matches_normalised_lines_and_reports_original_offsets(spark):
    long_line = generate_text(20, 1) + "é"
    short_line = generate_text(19, 2)
    two_lines = f"{generate_text(10, 3)}\n{generate_text(10, 4)}"
    unnormalised_line = long_line.replace("é", "é").upper().replace(" ", " \t")
    rows = [
        (None, long_line),
        (1, f"{long_line}\nown\n{short_line}\nwords\n{two_lines}"),
        (2, f"😀 start\n{unnormalised_line}\n\nend\n{short_line}"),
        (3, f"title\n{two_lines}"),
    ]
    actual = collect_by_key(find_repeats(table(spark, rows)), "doc_id")
    texts = {doc_id: row["text"] for doc_id, row in actual.items()}
    assert texts == {None: "", 1: rows[1][1], 2: "😀 start\n\nend", 3: "title"}
    last_line_span = {
        "start": rows[2][1].rindex("\n"),
        "end": len(rows[2][1]),
        "unit": "line",
    }
    assert actual[2]["removed_spans"] == [
        {"start": 7, "end": 8 + len(unnormalised_line), "unit": "line"},
        last_line_span,
    ]
    assert (actual[2]["n_removed_words"], actual[2]["n_removed_chars"]) == (
        39,
        2 + len(unnormalised_line) + len(short_line),
    )


def test_detects_duplicate_passages_at_any_offset_within_a_line(spark):
    passage = generate_text(50, 1)
    short_passage = generate_text(49, 2)
    rows = [
        (
            n,
            f"{generate_text(n, 100 + n)} {passage} {generate_text(30, 200 + n)} {short_passage} {n}",
        )
        for n in range(1, 40)
    ]
    rows.append((50, f"{generate_text(60, 3)} again: {generate_text(60, 3)}"))
    actual = collect_by_key(find_repeats(table(spark, rows)), "doc_id")
    assert actual[1]["text"] == rows[0][1]
    for doc_id, _ in rows[1:-1]:
        text = actual[doc_id]["text"]
        assert actual[doc_id]["n_removed_words"] == 50
        assert (
            text
            == f"{generate_text(doc_id, 100 + doc_id)} {generate_text(30, 200 + doc_id)} {short_passage} {doc_id}"
        )
    assert actual[50]["text"] == f"{generate_text(60, 3)} again:"


@pytest.mark.parametrize(
    ("anchor_words", "batch_rows"), [(1, 1000), (3, 1), (5, 7), (8, 7)]
)
def test_removes_exactly_the_words_in_duplicate_windows_and_lines(
    spark, anchor_words, batch_rows
):
    rng = random.Random(0)
    base_texts = [generate_text(40, seed).split() for seed in range(6)] + [
        ["la"] * 40,
        ["tick", "tock"] * 20,
    ]

    def sample_fragment():
        start = rng.randrange(35)
        return (
            rng.choice(base_texts)[start : start + rng.randint(1, 25)]
            + generate_text(rng.randrange(3), start).split()
        )

    texts = [
        [word for _ in range(rng.randint(1, 4)) for word in sample_fragment()]
        for _ in range(150)
    ]
    docs = table(
        spark, [(doc_id, " ".join(texts[doc_id])) for doc_id in [*range(150), 0, 1, 70]]
    )
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = set(
            collect_sorted_tuples(
                find_repeats(docs, LineDedupConfig(1, 8, anchor_words)),
                "doc_id",
                "text",
            )
        )

    expected, seen = set(), set()
    for doc_id, words in enumerate(texts):
        duplicate_indices = set(range(len(words)) if words in texts[:doc_id] else ())
        for start in range(len(words) - 7):
            if (window := tuple(words[start : start + 8])) in seen:
                duplicate_indices.update(range(start, start + 8))
            seen.add(window)
        expected.add(
            (
                doc_id,
                " ".join(
                    word
                    for index, word in enumerate(words)
                    if index not in duplicate_indices
                ),
            )
        )
    assert actual == expected


@pytest.mark.parametrize("lines_only", [False, True])
def test_line_spans_match_sequential_scan(spark, sample_dir, lines_only):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    actual = collect_by_key(
        find_repeats(docs, LineDedupConfig(lines_only=lines_only)), "doc_id"
    )
    seen = set()
    for doc_id, text in collect_sorted_tuples(
        docs.dropna(subset="text"), "doc_id", "text"
    ):
        expected_words = []
        for line in text.split("\n"):
            normalised = tuple(
                WORD_REGEX.findall(unicodedata.normalize("NFC", line).casefold())
            )
            expected_words += [] if normalised in seen else WORD_REGEX.findall(line)
            seen.add(normalised)
        spans = actual[doc_id]["removed_spans"]
        assert (
            WORD_REGEX.findall(
                remove_spans(text, [span for span in spans if span["unit"] == "line"])
            )
            == expected_words
        )
        assert actual[doc_id]["n_line_words"] == len(WORD_REGEX.findall(text)) - len(
            expected_words
        )
        assert actual[doc_id]["text"] == remove_spans(text, spans)
    units = {span["unit"] for row in actual.values() for span in row["removed_spans"]}
    assert units == ({"line"} if lines_only else {"line", "passage"})


def test_texts_are_shuffled_only_once(spark, sample_dir):
    deduped_df = remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    deduped_df.collect()
    assert re.search(
        r"ReusedExchange .*\nOutput.*document#", get_physical_plan(deduped_df)
    )


def test_preserves_edge_case_documents_and_drops_full_duplicates(spark):
    docs = table(spark, [*EDGE_CASE_DOCUMENTS, (2**62 + 2, generate_text(30_000, 5))])
    deduped_df = remove_repeats(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == in_order(
        EDGE_CASE_DOCUMENTS
    )
    assert find_repeats(table(spark, [])).collect() == []
