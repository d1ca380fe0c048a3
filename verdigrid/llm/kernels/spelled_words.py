"""Vectorized tokenization into lowercase words, for operators that need the word strings as well as their hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from verdigrid.llm.kernels.arrays import binary_array, lengths_to_offsets
from verdigrid.llm.kernels.words import flatten_to_bytes, hash_ranges

_BLANK, _BREAK = b" \n"


def build_normalization_table(blanks: bytes, breaks: bytes = b"") -> bytes:
    """Build a byte translation table that lowercases ASCII letters and normalizes delimiters.

    Bytes in ``blanks`` end a word. Bytes in ``breaks`` and line feeds end both a word and a segment.
    """
    delimiter_table = bytes.maketrans(
        blanks + breaks + b"\n", b" " * len(blanks) + b"\n" * (len(breaks) + 1)
    )
    return bytes(range(256)).lower().translate(delimiter_table)


@dataclass(frozen=True)
class SpelledWords:
    """Words stored as byte ranges of ``data``; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "SpelledWords":
        raw_bytes, text_offsets = flatten_to_bytes(texts, b"\n")
        data = np.frombuffer(raw_bytes.tobytes().translate(table), np.uint8)
        is_word_byte = (data != _BLANK) & (data != _BREAK)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            is_word_byte,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def continued(self) -> np.ndarray:
        """Return a mask of the words that are followed by another word in the same segment."""
        has_previous = np.ones(len(self.starts) + 1, bool)
        has_previous[
            np.searchsorted(self.starts, np.flatnonzero(self.data == _BREAK))
        ] = False
        return has_previous[1:]

    def strings(self, join_next: np.ndarray | None = None) -> pa.StringArray:
        """Return the words as strings, joining each word flagged in ``join_next`` to the next with one space."""
        if join_next is None:
            return binary_array(
                self.data[self.inside], lengths_to_offsets(self.lengths)
            ).view(pa.string())
        byte_mask = self.inside.copy()
        byte_mask[(self.starts + self.lengths)[join_next]] = True
        string_offsets = lengths_to_offsets(self.lengths + join_next)[
            np.append(True, ~join_next)
        ]
        return binary_array(self.data[byte_mask], string_offsets).view(pa.string())
