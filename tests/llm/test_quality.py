"""Tests for quality filtering. The small cases use synthetic prose, spam and shuffled text."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import key_sums, quality, word_model
from coppice.llm.arrays import lengths_to_offsets, sort_hashes
from coppice.llm.kneser_ney import (
    END,
    START,
    estimate_discounts,
    estimate_model,
    iter_model_parts,
    pack_grams,
)
from coppice.llm.quality import (
    TEXT_METRICS,
    QualityRules,
    evaluate_quality,
    compute_text_metrics,
)
from coppice.llm.queries import quality_verdicts
from coppice.sources.folders import Location
from coppice.sources.frames import read_table
from tests.llm import plain
from tests.llm.plain import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

ALPHABET = range(END, 22)


def reference_kneser_ney_probability(counts, gram, n_symbols=len(ALPHABET)):
    """Compute the interpolated modified Kneser-Ney probability directly from its definition."""
    if not gram:
        return 1 / n_symbols
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen_gram[1:] for seen_gram in counts), gram[1:], n_symbols
    )
    counts_of_counts = Counter(counts.values())
    discounts = [
        0,
        *estimate_discounts([counts_of_counts[count] for count in (1, 2, 3, 4)]),
    ]
    successor_counts = [
        count for seen_gram, count in counts.items() if seen_gram[:-1] == gram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
    return (
        counts[gram] - discounts[min(counts[gram], 3)] + backoff_mass * lower_order_prob
    ) / sum(successor_counts)


def extract_trigrams(texts):
    padded = [[START, START, *text, END] for text in texts]
    return [tuple(text[n : n + 3]) for text in padded for n in range(len(text) - 2)]


def pack_trigrams(texts, language):
    symbols = np.array([symbol for text in texts for symbol in text], int)
    return pack_grams(
        symbols,
        lengths_to_offsets(list(map(len, texts))),
        np.full(len(texts), language),
        3,
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([3, 0, 0, 0])
        == estimate_discounts([1, 1, 50, 1])
        == [0.5, 1.0, 1.5]
    )


def test_full_and_partitioned_models_match_reference_kneser_ney(spark):
    rng = random.Random(0)

    def generate_texts(count):
        weights = [1 / rank**2 for rank in range(1, len(ALPHABET))]
        return [
            rng.choices(ALPHABET[1:], weights, k=rng.randrange(30))
            for _ in range(count)
        ]

    train_texts = {0: generate_texts(3), 2: generate_texts(300)}
    test_texts = generate_texts(10) + [list(ALPHABET[:0:-1])]
    counts = Counter(
        int(gram)
        for lang, texts in train_texts.items()
        for gram in pack_trigrams(texts, lang)
    )
    entries_df = estimate_model(
        create_df(spark, "gram long, n long", counts.items()), 3
    ).cache()
    (full_model,) = iter_model_parts(entries_df, 3, len(ALPHABET), max_entries=10**6)
    parts = list(iter_model_parts(entries_df, 3, len(ALPHABET), max_entries=400))
    assert len(parts) >= 3

    for language, texts in train_texts.items():
        grams, train_counts = pack_trigrams(test_texts, language), Counter(
            extract_trigrams(texts)
        )
        expected = np.log(
            [
                reference_kneser_ney_probability(train_counts, gram)
                for gram in extract_trigrams(test_texts)
            ]
        )
        assert full_model.log_probabilities(grams) == pytest.approx(expected)
        assert sum(part.log_probabilities(grams) for part in parts) == pytest.approx(
            expected
        )
        for gram in grams[:20]:
            same_context_grams = (gram >> 10 << 10) + np.array(ALPHABET)
            assert np.exp(
                full_model.log_probabilities(same_context_grams)
            ).sum() == pytest.approx(1)


def passages_of(text):
    """Return the distinct (passage, position, trigram ending at that position) tuples of a text."""
    symbols = [*plain.split_words(text), END]
    return {
        (tuple(symbols[max(n - 7, 0) :][:8]), min(n, 7), gram)
        for n, gram in enumerate(extract_trigrams([plain.split_words(text)]))
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("order", [1, 3])
def test_held_out_scores_match_reference_model_fit_on_other_passages(
    spark, monkeypatch, order
):
    texts = [" ".join(generate_words(n, 2 * n, ["ka", "lo"])) for n in range(25)]
    texts += [
        texts[20],
        texts[20],
        f"new {texts[21]} end",
        "a b " * 20,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(text, "en") for text in texts] + [(text, None) for text in texts[5:12]]
    rows += [("all by itself", "rare")]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    ).repartition(5)
    monkeypatch.setattr(word_model, "KEYS_PER_PART", 50)

    def reference_log_probability(text, lang):
        same_lang_texts = [other for other, other_lang in rows if other_lang == lang]
        other_passages = set().union(*map(passages_of, same_lang_texts)) - passages_of(
            text
        )
        counts = Counter(gram[-order:] for _, _, gram in other_passages)
        n_symbols = (
            len(
                {word for other in same_lang_texts for word in plain.split_words(other)}
            )
            + 1
        )
        grams = extract_trigrams([plain.split_words(text)])
        return np.log(
            [
                reference_kneser_ney_probability(counts, gram[-order:], n_symbols)
                for gram in grams
            ]
        ).sum()

    actual = collect_sorted_tuples(
        word_model.compute_held_out_log_probabilities(docs_df, order)
    )
    assert [log_prob for _, log_prob in actual] == pytest.approx(
        [reference_log_probability(*row) for row in rows]
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "B ", "\n", " \n", "\r\n", "é|<", "\xa0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)
    ]
    texts += ["a " * 8, "a " * 9, " ".join(generate_words(0, 100_000) * 2), "z" * 10**6]
    metrics_df = create_documents_df(spark, texts).select(
        "doc_id", compute_text_metrics("text")
    )
    assert [row for _, row in collect_sorted_tuples(metrics_df)] == list(
        map(plain.text_measures, texts)
    )


def generate_sentences(seed, nouns):
    rng = random.Random(seed)
    return " ".join(
        f"the {rng.choice(nouns)} of a {rng.choice(nouns)} is" for _ in range(30)
    )


@pytest.mark.usefixtures("as_if_large")
def test_uses_per_language_perplexity_bands_and_rejects_edge_case_rows(
    spark, monkeypatch
):
    small_vocab, large_vocab = ([f"noun{n}" for n in range(size)] for size in (8, 60))
    shuffled_text = " ".join(
        random.Random(0).sample(generate_sentences(1, small_vocab).split(), 180)
    )
    repetitive_text = " ".join(f"{word} " * 7 for word in large_vocab)
    rows = [(generate_sentences(n, small_vocab), "en") for n in range(60)] + [
        (shuffled_text, "en")
    ]
    rows += [
        (" ".join(random.Random(n).choices(large_vocab, k=1800)), None)
        for n in range(60)
    ]
    rows += [(repetitive_text, None)] * 9 + [(text, "odd") for text in EDGE_CASE_TEXTS]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    rules = QualityRules(max_repeat_percent=100)
    verdicts = sorted(evaluate_quality(with_edge_case_rows(docs_df), rules).collect())

    assert [row.kept for row in verdicts] == [True] * 60 + [False] + [True] * 60 + [
        False
    ] * 16
    assert [row.base_failed for row in verdicts] == [False] * 130 + [True] * 7
    assert verdicts[60].perplexity > verdicts[60].band_high < verdicts[61].perplexity
    assert (
        verdicts[60].shape_perplexity
        > verdicts[60].shape_band_high
        < verdicts[61].shape_perplexity
    )
    assert verdicts[121].shape_perplexity < verdicts[121].shape_band_low
    monkeypatch.setattr(quality, "ENTRIES_PER_PART", 40_000)
    assert_same_rows(evaluate_quality(docs_df, rules).collect(), verdicts)
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_quality_verdicts_agree_with_unseen_labels(spark, small):
    verdicts_df = quality_verdicts(spark, small)
    docs = collect_sorted_tuples(
        read_table(spark, small, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(verdicts_df, "doc_id", *TEXT_METRICS) == [
        (doc_id, *plain.text_measures(text)) for doc_id, text in docs
    ]

    rows = verdicts_df.join(read_table(spark, small, "labels"), "doc_id").collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.97
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05


def test_rejects_gibberish_and_wrong_language_text_even_if_duplicated(spark, small):
    docs_df = read_table(spark, small, "documents").select("doc_id", "text", "lang")
    high_quality_docs = docs_df.join(
        read_table(spark, small, "labels").filter("quality = 1"), "doc_id"
    )
    high_quality_docs = collect_sorted_tuples(
        high_quality_docs.filter("length(text) > 1000"), "doc_id", "text", "lang"
    )
    # Generate synthetic gibberish from random letter pairs.
    letter_pairs = [
        first + second for first in ascii_lowercase for second in ascii_lowercase
    ]
    gibberish = [" ".join(generate_words(n, 200, letter_pairs)) for n in range(3)]
    german_texts = [text for _, text, lang in high_quality_docs if lang == "de"][:2]
    outlier_texts = (
        gibberish
        + [gibberish[0]] * 5
        + [f"{gibberish[1]} and so on"]
        + german_texts * 2
    )
    outliers_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(-1 - n, text, "en") for n, text in enumerate(outlier_texts)],
    )
    verdicts = evaluate_quality(
        docs_df.union(outliers_df.select(docs_df.columns))
    ).collect()

    rejected = [row for row in verdicts if row.doc_id < 0]
    assert [(row.base_failed, row.kept) for row in rejected] == [(False, False)] * 13
    assert all(row.perplexity > row.band_high for row in rejected)
    high_quality_ids = {doc_id for doc_id, _, _ in high_quality_docs}
    assert (
        np.mean(
            [
                r.kept
                for r in verdicts
                if r.doc_id in high_quality_ids and not r.base_failed
            ]
        )
        >= 0.99
    )


@pytest.mark.parametrize("kind", [bool, np.uint8, np.int32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 1000])
def test_int_compression_round_trips(kind, size):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, size).astype(kind)
    column = pa.chunked_array([[key_sums.compress_ints(values)] * 2])
    assert key_sums.decompress_ints(column, kind).tolist() == values.tolist() * 2


def test_small_sums_are_exact_and_stored_in_less_than_a_byte_each(spark):
    exchange = key_sums.KeySumExchange(3, np.dtype(np.uint32))
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(2**64, size=30_000, dtype=np.uint64))
    counts = rng.geometric(0.8, (2, len(keys)))
    counts[0, 7] = 2**31
    requests = pa.concat_tables(
        exchange.requests(block, keys, [block_counts])
        for block, block_counts in enumerate(counts)
    )
    replies = (
        exchange.replies(spark.createDataFrame(requests)).filter("block = 1").toArrow()
    )
    assert np.array_equal(exchange.read(replies).values[:, 0], counts.sum(0))
    assert replies.nbytes < len(keys)


def test_key_sum_exchange_runs_in_batches_without_shuffling_stored_requests(
    spark, monkeypatch, capsys
):
    docs_df = create_documents_df(
        spark, [" ".join(generate_words(n, 40, ["ka", "lo"])) for n in range(20)]
    )
    expected = collect_sorted_tuples(
        word_model.compute_held_out_log_probabilities(docs_df, 1)
    )
    original_replies = key_sums.KeySumExchange.replies
    parts_by_batch = []
    input_dirs = set()

    def replies_spy(self, requests):
        requests.explain()
        input_dirs.update(path.rpartition("/")[0] for path in requests.inputFiles())
        parts_by_batch.append({row.part for row in requests.collect()})
        return original_replies(self, requests)

    monkeypatch.setattr(key_sums.KeySumExchange, "replies", replies_spy)
    monkeypatch.setattr(word_model, "KEYS_PER_PART", 1)
    assert (
        collect_sorted_tuples(word_model.compute_held_out_log_probabilities(docs_df, 1))
        == expected
    )
    assert max(parts_by_batch[0]) < min(parts_by_batch[1])
    assert "Exchange" not in capsys.readouterr().out
    assert [Location(spark, path).exists() for path in input_dirs] == [False]
    assert not spark.catalog.listTables(pattern="coppice_*")


@pytest.mark.parametrize("highest", [3, 5000, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 1024])
def test_sort_hashes_is_stable_even_when_leading_bits_collide(highest, size):
    hashes = np.random.default_rng(0).integers(highest, size=size, dtype=np.uint64)
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
