"""Test toxicity scoring on held-out documents and toxic sentence detection, using made-up insults."""

import math
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import jobs
from ledgerlake.llm.toxicity import (
    SENTENCE_BIAS,
    ToxicityTrainingConfig,
    _compute_gradient,
    drop_toxic,
    train_toxicity,
)
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    generate_prose,
    evaluate_column,
    with_conflicting_columns,
    write_tables,
)

INSULTS = ["zorg", "quaxling", "quaxlish", "quaxlord"]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def example(number: int) -> str:
    insult = f" Ba {INSULTS[number // 4 % 4]} ke. " if number % 4 == 0 else " "
    return generate_prose(number) + insult + generate_prose(-number)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [*enumerate(map(example, range(200))), (None, "zorg"), (200, None)]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    edge_case_labels = [(None, 0), (200, 0), (1, None), (0, 1)]
    return train_toxicity(
        with_conflicting_columns(docs_df),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    toxic_sentences = ["Mö ZORG li!", "Nu quaxlette 3.5 pa"]
    text = f"{generate_prose(500)} {toxic_sentences[0]} {generate_prose(501)}\n{toxic_sentences[1]}\n{generate_prose(502)}"
    (prediction,) = evaluate_column(spark, model.score("text"), [text])
    assert [
        text[sentence.start : sentence.end] for sentence in prediction.sentences
    ] == toxic_sentences
    assert prediction.score > 0.99


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (prediction,) = evaluate_column(
        spark, model.score("text", sentence_threshold=0), ["Quaxe. Ba. Quaxi."]
    )
    clean_prob = math.prod(1 - sentence.score for sentence in prediction.sentences)
    assert len(prediction.sentences) == 2
    assert prediction.score == pytest.approx(1 - (1 - model.leak) * clean_prob)


def test_score_handles_edge_cases(spark, model):
    long_text = generate_prose(7, 200_000)
    predictions = evaluate_column(
        spark,
        model.score("text"),
        [None, "", "…", long_text, f"{long_text} Zorg", None],
    )
    assert [prediction.score >= 0.7 for prediction in predictions] == [False] * 4 + [
        True,
        False,
    ]
    assert predictions[0] == predictions[1] == predictions[5]
    assert predictions[0].score == pytest.approx(model.leak)


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, "Ba ke."), (1, "Ba ke."), (None, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (2, "Zorg.")])
    )
    expected_df = with_conflicting_columns(make_documents_df(spark, clean_rows))
    assert collect_sorted_rows(drop_toxic(docs_df, model, 0.7)) == collect_sorted_rows(
        expected_df
    )
    assert drop_toxic(make_documents_df(spark, []), model, 0.7).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(9, 1)]])
def test_score_is_zero_without_toxic_training_examples(spark, marks):
    model = train_toxicity(
        make_documents_df(spark, ["zorg"]), make_labels_df(spark, marks)
    )
    assert evaluate_column(spark, model.score("text")["score"], ["zorg"]) == [0]


def test_training_respects_rows_per_label_limit(spark):
    docs_df = make_documents_df(spark, [example(doc_id) for doc_id in range(200)])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )
    assert (
        len(
            train_toxicity(
                docs_df, labels_df, ToxicityTrainingConfig(rows_per_label=1)
            ).cues
        )
        == 0
    )


def test_learns_rare_insult_despite_many_stronger_features(spark):
    frequent_insults = " ".join(map("".join, product("bcdfghjklmnpq", repeat=4)))
    insults = [frequent_insults] * 12 + ["Zorg"] * 8 + [""] * 60
    docs_df = make_documents_df(
        spark, [f"{insult}. {generate_prose(n)}" for n, insult in enumerate(insults)]
    )
    labels_df = make_labels_df(
        spark, [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    )
    score_col = train_toxicity(docs_df, labels_df).score("text")["score"]
    rare_score, clean_score = evaluate_column(
        spark, score_col, ["Zorg.", generate_prose(500)]
    )
    assert rare_score > 0.7 and clean_score < 0.1


def test_job_meets_precision_and_recall_thresholds_on_held_out_documents(
    spark, large_dir
):
    labels_df = jobs.table(spark, large_dir, "labels")
    result_df = jobs.toxicity_scores(spark, large_dir).join(labels_df, "doc_id")
    held_out = result_df.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives > 0.9 * held_out.predicted.sum()
        and true_positives > 0.85 * held_out.toxic.sum()
    )


def test_held_out_labels_do_not_influence_scores(spark, tiny_dir, tmp_path):
    before_df = jobs.toxicity_scores(spark, tiny_dir)
    flipped_labels_df = (
        jobs.table(spark, tiny_dir, "labels")
        .join(before_df, "doc_id")
        .select("doc_id", expr("if(held_out, 1 - toxic, toxic) as toxic"))
    )
    docs_df = jobs.table(spark, tiny_dir, "documents")
    after_df = jobs.toxicity_scores(
        spark, write_tables(tmp_path, documents=docs_df, labels=flipped_labels_df)
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)


def test_noisy_or_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = [
        [rng.choice(6, 2, replace=False) for _ in range(bag_id % 4)]
        for bag_id in range(30)
    ]
    is_toxic = rng.random(30) < 0.4
    parameters = np.append(rng.random(6) * 4, -3)

    def compute_loss(parameters):
        loss = 0
        for sentences, label in zip(bags, is_toxic, strict=True):
            logits = [
                parameters[-1],
                *(SENTENCE_BIAS + parameters[s].sum() for s in sentences),
            ]
            clean_prob = math.prod(1 - 1 / (1 + math.exp(-logit)) for logit in logits)
            loss -= math.log(1 - clean_prob if label else clean_prob)
        return loss

    bag_ids = [bag_id for bag_id, sentences in enumerate(bags) for _ in sentences]
    flattened_bags = SimpleNamespace(
        is_toxic=is_toxic,
        bag_of_sentence=np.array(bag_ids),
        holders=np.repeat(np.arange(len(bag_ids)), 2),
        cues=np.concatenate(sum(bags, [])),
    )
    numerical_gradient = [
        (compute_loss(parameters + h) - compute_loss(parameters - h)) / 2e-6
        for h in np.eye(7) * 1e-6
    ]
    assert _compute_gradient(flattened_bags, parameters) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
