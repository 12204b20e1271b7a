"""A closed vocabulary for n-gram style models: each language's most frequent words, plus shapes.

Every word maps to a symbol. Function words get their own symbols and other words map to their word
shape, so perplexity measures whether a text is structured like prose rather than how rare its topic
is. The closed vocabulary also bounds the number of n-grams, regardless of corpus size.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from coppice.errors import InputError
from coppice.llm.arrays import count_pairs, row_sums, run_start_mask
from coppice.llm.kneser_ney import FIRST_FREE_SYMBOL, SYMBOL_BITS, pack_grams
from coppice.llm.texts import (
    CHUNK_BYTES,
    Columns,
    as_bytes,
    build_byte_mask,
    map_text_chunks,
    split_words,
)
from coppice.operators.relational import top_n_per_group

MAX_LANGUAGES = 1000
MAX_WORD_BYTES = 32

_REPEAT_SYMBOL = FIRST_FREE_SYMBOL
_FIRST_SHAPE_SYMBOL = _REPEAT_SYMBOL + 1
# A shape encodes a word's case, its last character, its length and whether it has a digit.
_SHAPE_DIMS = (4, 4, 3, 2)
_LENGTH_BIN_EDGES = (5, 9)
_FIRST_WORD_SYMBOL = _FIRST_SHAPE_SYMBOL + int(np.prod(_SHAPE_DIMS))
MAX_WORDS = (1 << SYMBOL_BITS) - _FIRST_WORD_SYMBOL

_UPPERCASE_LETTERS = build_byte_mask(string.ascii_uppercase.encode())
_LOWERCASE_LETTERS = build_byte_mask(string.ascii_lowercase.encode())
_DIGITS = build_byte_mask(string.digits.encode())
_PUNCTUATION_CLASSES = np.select(
    [
        build_byte_mask(b".?"),
        build_byte_mask(b",;:"),
        build_byte_mask(string.punctuation.encode()),
    ],
    [1, 2, 3],
)


class WordClasses:
    """A vocabulary of the `n_words` most frequent words per `lang`, fitted on all documents.

    A null `lang` is treated as its own language. Ties are broken by word sort order. A word that
    repeats the previous one maps to a dedicated repeat symbol.
    """

    def __init__(self, docs: DataFrame, n_words: int) -> None:
        if not 0 < n_words <= MAX_WORDS:
            raise InputError(f"a language can have 1 to {MAX_WORDS} words of its own")
        languages = docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).toArrow()
        if len(languages) > MAX_LANGUAGES:
            raise InputError(f"lang has more than {MAX_LANGUAGES} values")
        self._languages = languages["lang"].combine_chunks().sort()
        self.n_symbols = _FIRST_WORD_SYMBOL + n_words - FIRST_FREE_SYMBOL + 1

        top_words = _collect_frequent_words(docs, n_words)
        words = top_words["word"].combine_chunks().dictionary_encode()
        self._words = words.dictionary
        # The last column stays 0, because out-of-vocabulary words look it up with index -1.
        self._symbols = np.zeros((len(languages), len(self._words) + 1), np.int16)
        indices = (
            self._numbers(top_words["lang"].combine_chunks()),
            words.indices.to_numpy(),
        )
        self._symbols[indices] = _FIRST_WORD_SYMBOL + top_words["place"].to_numpy() - 1

    def grams(
        self, texts: pa.Array, langs: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and each end of text, and per-text offsets."""
        words = split_words(texts)
        lang_indices = self._numbers(langs)
        doc_indices = words.owners()
        vocab_indices = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy()
        )
        symbols = self._symbols[lang_indices[doc_indices], vocab_indices[words.codes]]
        symbols = np.where(
            symbols > 0, symbols, _encode_word_shapes(words.distinct)[words.codes]
        )
        symbols[~(run_start_mask(words.codes) | run_start_mask(doc_indices))] = (
            _REPEAT_SYMBOL
        )
        ngrams = pack_grams(symbols, words.bounds, lang_indices, order)
        return ngrams, words.bounds + np.arange(len(words.bounds))

    def _numbers(self, langs: pa.Array) -> np.ndarray:
        return pc.index_in(langs, self._languages).to_numpy()


def _collect_frequent_words(docs: DataFrame, n_words: int) -> pa.Table:
    def count_words(texts: pa.Array, langs: pa.Array) -> Columns:
        words = split_words(texts)
        encoded_langs = langs.dictionary_encode(null_encoding="encode")
        lang_indices = encoded_langs.indices.to_numpy()[words.owners()]
        lang_indices, codes, counts = count_pairs(lang_indices, words.codes)
        return {
            "lang": encoded_langs.dictionary.take(lang_indices),
            "word": words.distinct.take(codes),
            "n": counts,
        }

    schema = "lang string, word string, n long"
    partial_counts = map_text_chunks(
        count_words, schema, docs.select("text", "lang"), 2 * CHUNK_BYTES
    )
    short_words = partial_counts.filter(octet_length("word") <= MAX_WORD_BYTES)
    counts = short_words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return top_n_per_group(counts, ["lang"], [desc("n"), "word"], n_words).toArrow()


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = as_bytes(words)
    has_upper, has_lower, has_digit = (
        row_sums(mask[data], offsets) > 0
        for mask in (_UPPERCASE_LETTERS, _LOWERCASE_LETTERS, _DIGITS)
    )
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")
    shape_indices = (
        2 * has_upper + has_lower,
        _PUNCTUATION_CLASSES[data[offsets[1:] - 1]],
        length_bins,
        has_digit,
    )
    return _FIRST_SHAPE_SYMBOL + np.ravel_multi_index(shape_indices, _SHAPE_DIMS)
