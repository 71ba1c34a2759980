"""Test positive-unlabelled learning on held-out documents and a corpus with a known class prior."""

import random
import re
import string

import numpy as np
import pytest

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import jobs, quality
from ledgerlake.llm.quality import QualityTrainingConfig, score_quality, train_quality
from ledgerlake.llm.spelling import Spelling
from ledgerlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    generate_prose,
    evaluate_column,
    with_conflicting_columns,
    write_tables,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of three ways, selected by the seed."""
    words = generate_prose(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[1]} " * (50 + seed)][
        seed % 3
    ]


def ids(spark, doc_ids):
    return create_local_dataframe(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id long"
    )


def test_computes_statistics_for_short_text(spark):
    texts = ["", None, "Ab ab AB ab\nx.\nx."]
    spelling = Spelling.learn(
        make_documents_df(spark, ["ab x", "ab, ab", "Ab ab", "Ab ab"])
    )
    empty_stats, null_stats, text_stats = evaluate_column(
        spark, text_statistics("text", spelling), texts
    )
    stats_by_name = dict(zip(STATISTICS, text_stats, strict=True))
    assert empty_stats == null_stats == [0] * len(STATISTICS)
    assert stats_by_name["upper_case"] == pytest.approx(3 / (10 + 25))
    assert (
        stats_by_name["stuttered_words"]
        == stats_by_name["repeated_words"]
        == pytest.approx(4 / (6 + 5))
    )
    assert stats_by_name["repeated_trigrams"] == pytest.approx(1 / (6 + 5))
    assert (
        stats_by_name["repeated_lines"]
        == stats_by_name["unfinished_lines"]
        == pytest.approx(1 / (3 + 2))
    )
    assert stats_by_name["unknown_trigrams"] == pytest.approx(4 / (10 + 25))
    assert stats_by_name["rare_trigrams"] == pytest.approx((4 + 2 * 0.5) / (10 + 25))


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.3, False), (0.9, True)])
def test_weights_minimise_non_negative_risk(spark, prior, is_clamped):
    rng = np.random.default_rng(0)
    config = QualityTrainingConfig(prior, 0, 0.01, distrust=0)
    features = rng.random((400, len(STATISTICS)), np.float32)
    features[:250, :3] += 1
    training_dfs = (
        create_local_dataframe(spark, zip(rows.tolist()), "statistics array<float>")
        for rows in np.split(features, [100])
    )
    weights, _ = quality._train(*training_dfs, config)

    def compute_risk(weights, floor=0.0):
        positive_logits, unlabelled_logits = np.split(
            weights[0] + features @ weights[1:], [100]
        )
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        positive_risk = prior * np.logaddexp(0, -positive_logits).mean()
        return (
            positive_risk
            + max(negative_risk, floor)
            + config.ridge * weights @ weights / 2
        )

    def run_gradient_descent(floor):
        coefficients = np.zeros(len(weights))
        for step in range(1500):
            perturbations = np.eye(len(coefficients)) * 1e-5
            gradient = [
                (
                    compute_risk(coefficients + h, floor)
                    - compute_risk(coefficients - h, floor)
                )
                / 2e-5
                for h in perturbations
            ]
            coefficients -= np.array(gradient) * (1 - step / 1500)
        return coefficients

    assert compute_risk(weights) == pytest.approx(
        compute_risk(run_gradient_descent(0)), abs=1e-3
    )
    assert (
        compute_risk(run_gradient_descent(-np.inf)) > compute_risk(weights) + 0.05
    ) == is_clamped


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    trusted_df = make_documents_df(
        spark, [generate_prose(-seed, 40 + seed % 90) for seed in range(1, 600)]
    )
    unlabelled_texts = [
        (
            generate_low_quality_text(n)
            if n % 10 < 4
            else generate_prose(n + 600, 40 + n % 90)
        )
        for n in range(2000)
    ]
    model = train_quality(trusted_df, make_documents_df(spark, unlabelled_texts))
    assert model.prior == pytest.approx(0.6, abs=0.05)
    held_out_texts = [
        generate_prose(9000),
        generate_prose(9001, 100),
        generate_low_quality_text(9000),
        generate_low_quality_text(9001),
        generate_low_quality_text(9002),
    ]
    scores = evaluate_column(spark, model.score("text"), held_out_texts)
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.2


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (seed, generate_prose(seed) if seed < 60 else generate_low_quality_text(seed))
        for seed in range(100)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, generate_prose(1)),
        (1, generate_prose(1)),
        (202, "ba | " * 500_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    trusted_ids_df = ids(spark, [None, 1, *range(40)])
    result = score_quality(
        docs_df, trusted_ids_df, QualityTrainingConfig(prior=0.6)
    ).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert (
        scores[200] == scores[201] == 0
        and scores[None] == scores[1] > 0.5 > scores[202]
    )


def test_scores_are_neutral_without_trusted_documents(spark):
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, ["a"]), ids(spark, [])), "score"
    ) == [(0.5,)]
    assert score_quality(make_documents_df(spark, []), ids(spark, [1])).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    labels_df = jobs.table(spark, large_dir, "labels")
    labelled_df = jobs.quality_scores(spark, large_dir).join(labels_df, "doc_id")
    held_out_pdf = labelled_df.where("held_out").toPandas()
    recall = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert recall[0] > 0.9 and recall[1] > 0.99
    assert held_out_pdf.class_prior[0] == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.03
    )


def test_rejects_high_quality_text_with_randomised_letters(spark, sample_dir):
    docs_df = jobs.table(spark, sample_dir, "documents")
    rng = random.Random(0)
    positive_df = docs_df.join(
        jobs.table(spark, sample_dir, "labels").where("quality = 1"), "doc_id"
    )
    texts = [
        row.text for row in positive_df.where("n_chars between 300 and 600").collect()
    ]
    alphabets = "bcdfghjklmnpqrstvwxz", string.ascii_lowercase
    # Deliberately corrupt the spelling while preserving the structure of each text.
    corrupted_texts = [
        re.sub("[a-z]", lambda _: rng.choice(a), text)
        for a in alphabets
        for text in texts
    ]
    scores = evaluate_column(
        spark,
        train_quality(positive_df, docs_df).score("text"),
        texts + corrupted_texts,
    )
    assert np.median(scores[: len(texts)]) > 0.8 and max(scores[len(texts) :]) < 0.3


def test_training_uses_only_positive_labels_outside_held_out_fold(
    spark, tiny_dir, tmp_path
):
    baseline_df = jobs.quality_scores(spark, tiny_dir)
    labels_df = jobs.table(spark, tiny_dir, "labels")
    training_labels_df = labels_df.join(baseline_df, "doc_id").where(
        "quality = 1 and not held_out"
    )
    docs_df = jobs.table(spark, tiny_dir, "documents")
    data_dir = write_tables(
        tmp_path, documents=docs_df, labels=training_labels_df["doc_id", "quality"]
    )
    retrained_scores = dict(
        jobs.quality_scores(spark, data_dir)["doc_id", "score"].collect()
    )
    assert retrained_scores == pytest.approx(
        dict(baseline_df["doc_id", "score"].collect())
    )
