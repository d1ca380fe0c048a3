"""Word-level cache that runs a ``tokenizers`` tokenizer once per distinct word instead of once per occurrence."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdigrid.llm.kernels.arrays import binary_array, lengths_to_offsets, concat_ranges
from verdigrid.llm.kernels.words import flatten_to_bytes, is_space

# The cache is cleared once it exceeds this many words.
_CAPACITY = 1_500_000
_WORDS_PER_GROUP = 256
_WORD_SEPARATOR = "`"
_PROBE_TEXT = " It's Éa  b\tc\n\nD.e, f. 1,5 -x ,'s <|endoftext|> e\u0301 \u0301ΟΔΟΣ. a\u00a0b\x0b漢 字\x0c🙂\r\n"


class WordCache:
    """Caching wrapper that returns the same token IDs as the tokenizer, without adding special tokens.

    A probe text detects tokenizers that are sensitive to whitespace or merge a letter with the period after
    it. These bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._fence = self._whole([_WORD_SEPARATOR])[0]
        self.by_word = (
            self._by_word(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._whole([_PROBE_TEXT])[0].tolist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        return (
            self._by_word(texts)
            if self.by_word
            else self._whole(texts.fill_null("").to_pylist())
        )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _CAPACITY:
            self._forget()
        words, word_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        # Look up the cached words in the batch dictionary, not the reverse, to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))

        codes = encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        counts = (self._offsets[cache_indices + 1] - starts)[codes]
        return self._ids[concat_ranges(starts[codes], counts)], np.diff(
            lengths_to_offsets(counts)[word_offsets]
        )

    def _learn(self, words: pa.BinaryArray) -> None:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded_groups = [
            self._together(texts[start : start + _WORDS_PER_GROUP])
            for start in range(0, len(texts), _WORDS_PER_GROUP)
        ]
        token_counts = np.concatenate(
            [np.empty(0, np.int64), *(counts for _, counts in encoded_groups)]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded_groups)])
        self._offsets = np.append(
            self._offsets, self._offsets[-1] + np.cumsum(token_counts)
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one text with a separator after each, at half the cost of encoding them individually."""
        ids = self._whole([f" {_WORD_SEPARATOR} ".join([*words, ""])])[0]
        is_separator = np.isin(ids, self._fence)
        if len(self._fence) != 1 or is_separator.sum() != len(words):
            return self._whole(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split on whitespace and between an ASCII letter and a period or comma; return the words and per-text offsets."""
    data, offsets = flatten_to_bytes(texts, b" ")
    space_mask = is_space(data)
    is_word_start = np.append(True, space_mask[:-1])
    is_word_start[1:] |= ((data[:-1] | 0x20) - np.uint8(ord("a")) < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_word_start &= ~space_mask
    word_bytes = data[~space_mask]
    words = binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[~space_mask]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
