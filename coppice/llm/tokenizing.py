"""Encode full texts as token ids using a `tokenizers` definition."""

import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coppice.llm.arrays import lengths_to_offsets, row_sums
from coppice.llm.texts import (
    as_bytes,
    build_byte_mask,
    from_bytes,
    to_list_array,
    lookup_vocabulary_indices,
    split_words,
)

MEMO_BYTES = 32 * 1024 * 1024
ENCODE_BATCH_SIZE = 500

_ALPHANUMERIC = build_byte_mask((string.ascii_letters + string.digits).encode())
_LOWERCASE_LETTERS = build_byte_mask(string.ascii_lowercase.encode())
_PUNCTUATION = build_byte_mask(b".,;:!?")
_PROBE_TEXT = " One  two,\tthree's\n4.5\x0b-\x0cfive?!\r\né . six; e.g. 7:8 Go! "


class Encoder:
    """Produces the same token ids as the wrapped tokenizer, without adding special tokens.

    If the tokenizer drops whitespace and splits punctuation from words, a word's encoding is
    independent of its context. Each word is then tokenized once and cached, up to `MEMO_BYTES`.
    A full cache evicts the words that have had no hits, so it adapts to a changing vocabulary.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = _encode_strings(self._tokenizer, self._words)
        self._came_again = np.zeros(0, bool)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_tokens])
        expected_ids = _encode_strings(self._tokenizer, probes).values.to_numpy()
        self._is_wordwise = np.array_equal(
            self._encode_by_word(probes)[0], expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._is_wordwise:
            return self._encode_by_word(texts)
        ids = _encode_strings(self._tokenizer, texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = as_bytes(texts)
        punctuation_indices = np.flatnonzero(_PUNCTUATION[data])
        split_points = punctuation_indices[_ALPHANUMERIC[data[punctuation_indices - 1]]]
        spaced = np.insert(data, split_points, ord(" ")), offsets + np.searchsorted(
            split_points, offsets
        )
        words = split_words(from_bytes(*spaced, pa.large_string()))
        ids = self._recall(words.distinct).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, encoding and caching any misses.

        Words containing only a-z skip normalization and pre-tokenization, which are half the cost.
        """
        indices = lookup_vocabulary_indices(self._words, words)
        self._came_again[indices[indices >= 0]] = True
        misses = np.flatnonzero(indices < 0)
        data, offsets = as_bytes(words.take(misses))
        is_lowercase = row_sums(~_LOWERCASE_LETTERS[data], offsets) == 0
        lowercase_words = words.take(misses[is_lowercase])
        other_words = words.take(misses[~is_lowercase])
        indices[np.r_[misses[is_lowercase], misses[~is_lowercase]]] = len(
            self._words
        ) + np.arange(len(misses))
        lowercase_ids = _encode_strings(
            Tokenizer(self._tokenizer.model), lowercase_words
        )
        ids = pa.concat_arrays(
            [self._ids, lowercase_ids, _encode_strings(self._tokenizer, other_words)]
        )
        self._remember(
            pa.concat_arrays([self._words, lowercase_words, other_words]), ids
        )
        return ids.take(indices)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        hit_mask = np.pad(self._came_again, (0, len(words) - len(self._came_again)))
        if words.nbytes + ids.nbytes >= MEMO_BYTES:
            words = words.filter(hit_mask)
            ids = ids.filter(hit_mask)
            hit_mask = np.zeros(len(words), bool)
        self._words, self._ids, self._came_again = words, ids, hit_mask


def _encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    raw = strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    ids = array("I")
    counts = np.zeros(len(raw), np.int64)
    for start in range(0, len(raw), ENCODE_BATCH_SIZE):
        batch = [
            item.decode(errors="replace")
            for item in raw[start : start + ENCODE_BATCH_SIZE]
        ]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoding.ids)
        np.add.at(counts[start:], np.array(encoding.word_ids, np.int64), 1)
    return to_list_array(lengths_to_offsets(counts), np.array(ids, np.uint32))
