"""Language identification tests. The small test cases use two synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from coppice.errors import InputError
from coppice.llm import gru, language
from coppice.llm.language import (
    fit_identifier,
    identify_languages,
    detect_language_spans,
)
from coppice.llm.queries import document_languages
from coppice.sources.frames import read_table
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def generate_default_language_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def generate_other_language_text(seed, n_words):
    return " ".join(generate_words(seed, n_words, ["örk", "zsch", "pfü", "äx", "qwy"]))


@pytest.fixture(scope="module")
def identifier(spark):
    labelled = create_documents_df(
        spark,
        [generate_default_language_text(n, 30) for n in range(20)] + EDGE_CASE_TEXTS,
        "soft",
    )
    labelled = labelled.union(
        create_documents_df(
            spark, [generate_other_language_text(n, 30) for n in range(20)], "hard"
        )
    )
    labelled = labelled.union(create_documents_df(spark, ["no label"], None))
    return fit_identifier(with_edge_case_rows(labelled), n_steps=30)


def make_random_network_case():
    rng = np.random.default_rng(0)
    network = gru.BiGRUWeights(
        *[array.astype(float) for array in gru.init_network(3, 4, rng)]
    )
    windows = rng.integers(0, 3, (6, 4))
    windows[4:, 0] = gru.PADDING
    return rng, network, windows, np.array([0, 1, 2, 1])


def test_backpropagation_through_time_matches_finite_differences():
    rng, network, windows, classes = make_random_network_case()

    def loss(weights):
        target_probs = gru.probabilities(weights, windows)[classes, :, np.arange(4)].T
        return -np.log(target_probs[windows != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, classes)._asdict().items()
    ):
        weights = getattr(network, name)
        delta = rng.normal(0, 1e-6, weights.shape) * (name == "bias" or weights != 0)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + sign * delta})) for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    _, network, windows, _ = make_random_network_case()
    baseline = gru.probabilities(network, windows)
    assert gru.probabilities(network, windows[:4])[:, :, 0] == pytest.approx(
        baseline[:, :4, 0]
    )
    for position in (0, 5):
        perturbed = windows.copy()
        perturbed[position, 1] = 9
        assert (
            gru.probabilities(network, perturbed)[:, 3, 1] != baseline[:, 3, 1]
        ).all()


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, identifier):
    texts = EDGE_CASE_TEXTS + [
        f"{generate_default_language_text(1, 20_000)} {generate_other_language_text(1, 40_000)}",
        generate_default_language_text(99, 5),
    ]
    result = identify_languages(
        with_edge_case_rows(create_documents_df(spark, texts)), identifier
    )
    rows = collect_sorted_tuples(result.dropna().distinct())

    assert result.count() == 3 * len(texts) == 3 * len(rows)
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0.0) for n in (0, 1, 2, 6)
    ]
    assert [row[1] for row in rows[-2:]] == ["hard", "soft"]
    assert 0.6 < rows[-2][2] < 0.85 < rows[-1][2] <= 1
    assert identify_languages(create_documents_df(spark, []), identifier).isEmpty()


def test_spans_cover_every_byte_and_detect_language_boundary(spark, identifier):
    first = generate_default_language_text(5, 50)
    second = generate_other_language_text(5, 50)
    rows = collect_sorted_tuples(
        detect_language_spans(
            create_documents_df(spark, [None, f"{first} {second}", ""]), identifier
        )
    )
    labels = [lang for start, end, lang in rows[1][1] for _ in range(start, end)]
    expected = ["soft"] * len(first) + ["hard"] * (len(second.encode()) + 1)
    assert (
        rows[0][1] == rows[2][1] == [] and np.mean(np.array(labels) == expected) > 0.95
    )


def test_empty_training_set_predicts_und_and_too_many_languages_raises(
    spark, monkeypatch
):
    untrained_model = fit_identifier(create_documents_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(create_documents_df(spark, ["word"]), untrained_model)
    ) == [(0, "und", 0.0)]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 0)
    with pytest.raises(InputError):
        fit_identifier(create_documents_df(spark, ["word"]))


def test_identifies_held_out_documents_without_label_leakage(spark, small, folder):
    docs = read_table(spark, small, "documents")
    masked_label = when(crc32(col("doc_id").cast("string")) % 3 == 1, "hidden")
    masked_docs = docs.withColumn("lang", masked_label.otherwise(docs.lang))
    masked_docs.write.parquet(f"{folder}/documents.parquet")
    rows = (
        document_languages(spark, folder)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_training_sample_excludes_duplicates_and_texts_without_letters(
    spark, monkeypatch
):
    # Each text yields one window, so a language's window count equals its sample size.
    noise_texts = ["one more copy"] * 3000 + [str(n) for n in range(3000)]
    labelled = create_documents_df(
        spark, noise_texts + [f"many {n}" for n in range(500)], "large"
    )
    labelled = labelled.union(
        create_documents_df(spark, noise_texts + ["one", "two"], "small")
    )
    monkeypatch.setattr(
        language, "train", lambda windows, classes, *_: np.bincount(classes)
    )
    model = fit_identifier(labelled, rows_per_language=50)

    assert dict(zip(model.languages, model.network)) == {"large": 50, "small": 3}
