"""Vectorized word splitting and hashing. A word is a run of bytes other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdigrid.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets. Nulls count as empty."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def octets(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the eight-byte window at each byte offset as a uint64, for offsets up to ``padding`` past the end."""
    padded = np.concatenate([data, np.full(padding + 8, 0xFF, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges can have any length."""
    blocks = octets(data)
    hashes = (
        mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        block_counts = (lengths[long_indices] - 1) // 8
        range_indices = np.repeat(long_indices, block_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        tail_blocks = (
            blocks[starts[range_indices] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[range_indices] - byte_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
            lengths_to_offsets(block_counts)[:-1],
        )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word hashes and lengths for a batch of texts; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words and hash them, ignoring ASCII case."""
        data, offsets = flatten_to_bytes(texts, b" ")
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
            0x20
        )
        return cls(
            hash_ranges(lowercased, starts, lengths),
            lengths,
            np.searchsorted(starts, offsets),
        )

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct ``size``-word shingle hashes. A shorter text is a single shingle."""
        shingles = _hash_ngrams(self.hashes, size)
        sets = []
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            if stop - start < size:
                sets.append(_hash_ngrams(self.hashes[start:stop], max(stop - start, 1)))
            else:
                values = np.sort(shingles[start : stop - size + 1])
                sets.append(
                    np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
                )
        return sets


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes).view(np.int64)
