import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saletide.llm import jobs, toxicity
from saletide.llm.label_model import LabelModel, sigmoid
from saletide.llm.toxicity import TrainingLimits, score_toxicity, train_toxicity
from saletide.llm.voters import DEFAULT_LABELING_FUNCTIONS, Lexicon
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    make_df,
)

# The toxic texts in this module are synthetic test data.
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def make_corpus(toxic_words):
    """Generate a corpus in which every eighth text contains three of the given toxic words."""
    rng = random.Random(0)
    return [
        " ".join([generate_text(rng, 40), *rng.sample(toxic_words, 3 * (n % 8 == 0))])
        for n in range(800)
    ]


def test_label_model_recovers_recalls_and_detects_duplicate_labeling_function_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    recalls = np.array([0.8, 0.7, 0.6, 0.5, 0.9, 0.4])
    votes = rng.random((len(is_toxic), 6)) < np.where(is_toxic[:, None], recalls, 0.03)
    patterns, counts = np.unique(
        np.column_stack((votes, votes[:, 5])), axis=0, return_counts=True
    )
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.recall[:6] == pytest.approx(recalls, abs=0.04)
    assert model.parents[6] == 5 or model.parents[5] == 6
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 0, 0, 0, 1, 0, 0]], bool)
    )
    assert correlated_posterior < 0.1 < 0.7 < independent_posterior


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    docs_df = make_documents(
        spark,
        enumerate(
            make_corpus(["idiot", "loser", "scum", "bastard", "grobnik", "vashtor"])
        ),
    )
    model = train_toxicity(docs_df)
    assert collect_by_doc_id(score_toxicity(docs_df, model), "predicted") == {
        n: int(n % 8 == 0) for n in range(800)
    }
    toxic_score, clean_score = model.score(
        pa.array(["Grobnik! You vashtor, grobnik and vashtor.", "a fine day"])
    )
    assert toxic_score > 0.7 > 0.1 > clean_score


def test_learns_corpus_specific_toxicity_from_labels_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "grobnik vashtor zelkun"),
        (902, generate_text(rng, 100_000)),
        *[(903, "?!")] * 2,
    ]
    rows = [
        *enumerate(make_corpus(["grobnik", "vashtor", "zelkun", "prawdy"])),
        *edge_cases,
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {name: F.lit("extra") for name in ("toxic", "score", "draw")}
    )
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (0, 0),
        (301, None),
        (None, 1),
        (5000, 1),
    ]
    scored_rows = score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        *range(0, 800, 8),
        None,
    }


@pytest.mark.parametrize("edits", [0, 3])
def test_duplicates_of_long_toxic_text_do_not_dominate_training(spark, edits):
    rng = random.Random(2)
    long_text = generate_text(rng, 3000)
    duplicates = [
        f"{replace_random_words(rng, long_text, edits)} you idiot, loser and scum"
        for _ in range(400)
    ]
    docs_df = make_documents(
        spark,
        enumerate(
            [*make_corpus(["grobnik", "vashtor", "zelkun", "prawdy"]), *duplicates]
        ),
    )
    expected = {n: int(n % 8 == 0 or n >= 800) for n in range(1200)}
    labels_df = make_df(
        spark, [(n, label) for n, label in expected.items() if n % 3], LABELS_SCHEMA
    )
    assert (
        collect_by_doc_id(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df)), "predicted"
        )
        == expected
    )


def test_duplicates_do_not_change_classifier_and_all_lexicon_terms_are_features(spark):
    texts = make_corpus(["idiot", "loser", "scum", "bastard", "grobnik", "vashtor"])
    baseline_model, duplicates_model = (
        train_toxicity(make_documents(spark, enumerate(texts + texts[:1] * n)))
        for n in (0, 400)
    )
    assert (
        baseline_model.terms == duplicates_model.terms
        and baseline_model.weights == pytest.approx(duplicates_model.weights)
    )
    assert all(
        set(labeling_fn.terms) <= set(baseline_model.terms)
        for labeling_fn in DEFAULT_LABELING_FUNCTIONS
        if isinstance(labeling_fn, Lexicon)
    )


def test_classifier_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = train_toxicity(make_documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert collect_by_doc_id(
        score_toxicity(make_documents(spark, [(1, "any text"), (2, None)]), model),
        "predicted",
    ) == {1: 0, 2: 0}


def test_job_is_accurate_on_held_out_labels(spark, corpus_dir):
    predictions = jobs.toxicity_scores(spark, corpus_dir).where("held_out")
    predictions = predictions.join(
        jobs.read_table(spark, corpus_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        (predictions.predicted == predictions.toxic).mean()
        > 0.92
        > (predictions.toxic == 0).mean()
    )
    true_positives = (predictions.predicted * predictions.toxic).sum()
    assert (
        true_positives / predictions.predicted.sum() >= 0.9
        and true_positives / predictions.toxic.sum() >= 0.6
    )


def test_posterior_matches_bayes_rule_for_generative_model():
    patterns = np.array(list(product([False, True], repeat=5)))
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.04], [0.8, 0.7, 0.6, 0.5, 0.9]])
    joint_clean, joint_toxic = np.where(
        patterns, rates[:, None], 1 - rates[:, None]
    ).prod(axis=2) * [[0.8], [0.2]]
    model = LabelModel.fit(
        np.vstack([patterns] * 2),
        1e9 * np.append(joint_clean, joint_toxic),
        np.repeat([0.0, 1.0], 32),
    )
    assert model.posterior(patterns) == pytest.approx(
        joint_toxic / (joint_clean + joint_toxic), abs=1e-4
    )


def test_logistic_regression_weights_match_newtons_method():
    rng = np.random.default_rng(1)
    features = rng.random((300, 6)) * (rng.random((300, 6)) < 0.5)
    features[:, -2] = 1
    targets = sigmoid(features @ rng.normal(0, 2, 6))
    prior_weights = np.array([0, 0, 0, 0, -3.0, 0])
    weights = np.zeros(6)
    penalty = toxicity._L2_PENALTY * np.eye(6)
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + penalty @ (
            weights - prior_weights
        )
        weights -= np.linalg.solve(
            features.T * probabilities * (1 - probabilities) @ features + penalty,
            gradient,
        )
    examples = pa.table(
        {
            "toxic": targets,
            "features": [list(range(6))] * 300,
            "values": features.tolist(),
        }
    )
    assert toxicity._fit_logistic(examples, 6) == pytest.approx(weights, abs=0.01)


def test_duplicates_do_not_shrink_training_sample(spark):
    texts = make_corpus(["idiot", "loser", "scum", "grobnik"])
    limits = TrainingLimits(training_rows=400)
    baseline_model, duplicates_model = (
        train_toxicity(make_documents(spark, enumerate(texts * n)), bounds=limits)
        for n in (1, 10)
    )
    assert (
        baseline_model.terms == duplicates_model.terms
        and baseline_model.weights == pytest.approx(duplicates_model.weights)
    )
