"""Tests for the toxicity model, trained on document-level labels and evaluated on held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key
from tillwise.llm.queries import sentence_toxicity
from tillwise.llm.toxicity import ToxicityModel, ToxicityTrainingConfig, loss_gradient
from tillwise.sources.tables import write_table

LABELS_SCHEMA = "doc_id long, toxic int"
# The insult is made up for the test.
INSULT = "You utter snarfblat!"


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(
        {"snarf-": math.log(9)}, bias=-math.log(9), leak=-math.log(99)
    )
    rows = [
        (1, None),
        (2, " ... "),
        (3, "Fine."),
        (4, "É fine! SNARFING here.\nA snarf, v1.2 snarf"),
    ]
    rows_by_id = collect_by_key(model.score(table(spark, rows)), "doc_id")
    # One feature match raises the sigmoid from 0.1 to 0.5 and two to 0.9. Rescaling [0.1, 1] to [0, 1] gives 4/9 and 8/9.
    expected = {1: 0.01, 2: 0.01, 3: 0.01, 4: 1 - 0.99 * 5 / 9 * 1 / 9}
    assert {
        doc_id: row["score"] for doc_id, row in rows_by_id.items()
    } == pytest.approx(expected)
    toxic_spans = [
        (span["start"], span["end"], round(9 * span["score"], 9))
        for span in rows_by_id[4]["offending_sentences"]
    ]
    assert toxic_spans == [(8, 22, 4), (23, 42, 8)]


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(60, n)}. {INSULT * (n % 5 == 0)} You utter {generate_text(40, -n)}",
        )
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 300)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        table(spark, rows + rows[:5] + EDGE_CASE_DOCUMENTS),
        table(spark, labels, LABELS_SCHEMA),
    )
    model.save(spark, tmp_path)
    assert ToxicityModel.load(spark, tmp_path) == model

    long_text = f"{generate_text(20_000, 1)}. {INSULT} {generate_text(50, 2)}"
    scored_df = model.score(table(spark, [*EDGE_CASE_DOCUMENTS, (50, long_text)]))
    assert collect_sorted_tuples(scored_df.filter("score < 0.3"), "doc_id") == in_order(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    (toxic_span,) = scored_df.filter("doc_id = 50").first().offending_sentences
    assert long_text[toxic_span.start : toxic_span.end] == INSULT


def test_loss_gradient_matches_finite_differences():
    bags = [
        (True, [([(0, 2), (1, 1)], 3), ([(1, 1)], 1)]),
        (False, [([(0, 1)], 2)]),
        (True, []),
        (False, []),
    ]

    def compute_loss(params):
        total = 0.0
        for is_toxic, sentences in bags:
            p_non_toxic = 1 / (1 + math.exp(params[-1]))
            for features, n_repeats in sentences:
                odds = math.exp(
                    -3 + sum(params[feature] * count for feature, count in features)
                )
                p_non_toxic *= ((1 + math.exp(-3)) / (1 + odds)) ** n_repeats
            total -= math.log(1 - p_non_toxic if is_toxic else p_non_toxic)
        return total

    sentence_type = pa.struct(
        {
            "cues": pa.list_(pa.struct({"cue": pa.int32(), "n": pa.int32()})),
            "n": pa.int32(),
        }
    )
    rows = pa.array(
        bags, pa.struct({"toxic": pa.bool_(), "sentences": pa.list_(sentence_type)})
    )
    params = np.array([0.7, 1.1, -2.0])
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert loss_gradient(
        pa.RecordBatch.from_struct_array(rows), params, bias=-3
    ) == pytest.approx(numerical_gradient)


def make_toxicity_rows():
    return [
        (n, f"{generate_text(20, n)}. {INSULT * (n % 5 == 0)}", int(n % 5 == 0))
        for n in range(200)
    ]


def test_fit_and_score_handle_very_large_document(spark):
    labelled_df = table(
        spark,
        [*make_toxicity_rows(), (200, f"{INSULT} " * 650_000, 1)],
        "doc_id long, text string, toxic int",
    )
    flagged_df = (
        ToxicityModel.fit(labelled_df, labelled_df)
        .score(labelled_df)
        .filter("score >= 0.3")
    )
    assert collect_sorted_tuples(flagged_df, "doc_id") == [
        (n,) for n in range(0, 201, 5)
    ]


def test_distributed_training_matches_local_training(spark, monkeypatch):
    labelled_df = table(
        spark, make_toxicity_rows(), "doc_id long, text string, toxic int"
    )
    config = ToxicityTrainingConfig(n_steps=4)
    local_model = ToxicityModel.fit(labelled_df, labelled_df, config)
    monkeypatch.setattr("tillwise.llm.toxicity.MAX_GATHERED_CUES", 0)
    assert local_model.weights and ToxicityModel.fit(
        labelled_df, labelled_df, config
    ).weights == pytest.approx(local_model.weights)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, scores = make_toxicity_rows(), []
    write_table(table(spark, [row[:2] for row in rows]), tmp_path, "documents")
    for flip_held_out in (False, True):
        labels = [
            (
                doc_id,
                toxic ^ (flip_held_out and zlib.crc32(str(doc_id).encode()) % 4 == 2),
            )
            for doc_id, _, toxic in rows
        ]
        write_table(table(spark, labels, LABELS_SCHEMA), tmp_path, "labels")
        scores.append(
            collect_sorted_tuples(sentence_toxicity(spark, tmp_path), "doc_id", "score")
        )
    assert scores[0] == scores[1]


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = ToxicityModel.fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        model.score(table(spark, [(1, generate_text(30_000, 1))])).first().score < 0.01
    )
    assert model.score(table(spark, [])).collect() == []


def test_held_out_precision_and_recall(spark, larger_dir):
    labelled_df = sentence_toxicity(spark, larger_dir).join(
        spark.read.parquet(f"{larger_dir}/labels.parquet"), "doc_id"
    )
    agg_exprs = ("sum(predicted * toxic)", "sum(predicted)", "sum(toxic)")
    n_true_positives, n_predicted, n_toxic = (
        labelled_df.filter("held_out").selectExpr(*agg_exprs).first()
    )
    # About 1 in 16 documents labelled toxic is junk text that no longer contains its toxic words, which limits recall.
    assert (
        n_true_positives >= 0.95 * n_predicted
        and n_true_positives >= 0.85 * n_toxic > 50
    )
