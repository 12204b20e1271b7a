"""Tests for toxicity classification. The small cases use synthetic toxic words and labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from coppice.llm.chains import (
    Features,
    fit_chain,
    fit_logistic_regression,
    predict_out_of_fold,
    predict_chain,
)
from coppice.llm.queries import document_toxicity
from coppice.llm.toxicity import fit_toxicity, score_toxicity, remove_toxic
from coppice.sources.frames import read_table
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import create_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def make_one_hot_features(feature_indices):
    n_rows = len(feature_indices)
    return Features(
        np.arange(n_rows),
        np.array(feature_indices),
        np.ones(n_rows),
        np.zeros((n_rows, 0)),
    )


def generate_text(seed, n_words, insult=False, threat=False):
    words = generate_words(seed, n_words)
    for stem, is_included in (("grubwyx", insult), ("smyzt", threat)):
        words += [
            stem + suffix
            for suffix in generate_words(seed, is_included * (2 + n_words // 50))
        ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    flags = [(int(rng.random() < 0.3), int(rng.random() < 0.3)) for _ in range(400)]
    texts = [
        generate_text(n, rng.choice([10, 50, 400]), *doc_flags)
        for n, doc_flags in enumerate(flags)
    ]
    labels = [
        (n, insult, threat, insult * threat if n % 4 else None)
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*labels, *labels[:9], (None, 1, 1, 1), (400, 0, 0, 0), (999,)],
    )
    return fit_toxicity(
        with_edge_case_rows(create_documents_df(spark, texts + EDGE_CASE_TEXTS)),
        labels,
        CATEGORIES,
        350,
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    feature_indices = np.arange(200) // 5
    features = make_one_hot_features(feature_indices)
    labels = feature_indices % 2.0
    in_sample_probs = fit_logistic_regression(features, labels, 200).probabilities(
        features
    )
    out_of_fold_probs = predict_out_of_fold(features, labels, 200, np.arange(200) // 50)
    assert np.ptp(in_sample_probs) > 0.3 and np.ptp(out_of_fold_probs) < 0.01


def test_chained_classifier_learns_from_previous_classifier_probability():
    feature_indices = np.arange(200) % 2
    features = make_one_hot_features(feature_indices)
    feature_mask = np.array([[True, True], [False, False]])
    chain = fit_chain(
        features,
        np.array([feature_indices, 1 - feature_indices], float),
        feature_mask,
        np.arange(200) // 50,
    )
    assert predict_chain(chain, features).round().tolist() == [[0, 1], [1, 0]] * 100


def test_distinguishes_categories_in_unseen_texts_of_any_length(spark, model):
    cases = [
        (n_words, insult, threat)
        for n_words in (15, 300, 100_000)
        for insult in (0, 1)
        for threat in (0, 1)
    ]
    docs_df = create_documents_df(
        spark, [generate_text(1000 + n, *case) for n, case in enumerate(cases)]
    )
    scores = np.array(collect_sorted_tuples(score_toxicity(docs_df, model)))[:, 1:]
    assert scores.round().tolist() == [
        [insult, threat, insult and threat] for _, insult, threat in cases
    ]


def test_remove_toxic_drops_only_selected_categories_and_keeps_edge_case_rows(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30, threat=True)]
    docs_df = with_edge_case_rows(
        create_documents_df(spark, [*texts, generate_text(2, 30, insult=True)])
    )

    filtered_df = remove_toxic(docs_df, model, ["insult", "severe"])
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        with_edge_case_rows(create_documents_df(spark, texts))
    )
    assert score_toxicity(docs_df, model).count() == docs_df.count()
    assert remove_toxic(create_documents_df(spark, []), model, CATEGORIES).isEmpty()


def test_model_fit_without_labels_scores_zero(spark):
    docs_df = create_documents_df(spark, [None, generate_text(1, 30, insult=True)])
    untrained_model = fit_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, []), CATEGORIES
    )
    assert collect_sorted_tuples(score_toxicity(docs_df, untrained_model)) == [
        (0, 0.0, 0.0, 0.0),
        (1, 0.0, 0.0, 0.0),
    ]


def test_document_toxicity_detects_held_out_toxic_documents(spark, data_root, folder):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df.filter(~is_held_out).write.parquet(f"{folder}/labels.parquet")
    ground_truth_df = labels_df.filter(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("actual")
    )
    rows = document_toxicity(spark, folder).join(ground_truth_df, "doc_id").collect()

    assert np.mean([row.toxic for row in rows if row.actual]) >= 0.9
    assert np.mean([row.toxic for row in rows if not row.actual]) <= 0.01
