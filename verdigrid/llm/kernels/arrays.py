"""Vectorised operations on ragged arrays stored as flat values and offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Apply :func:`mix64` to the low 64 bits of a Python integer."""
    value %= 2**64
    value = (value ^ value >> 30) * int(_FIRST) % 2**64
    value = (value ^ value >> 27) * int(_SECOND) % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows where any column differs from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows."""
    return np.flatnonzero(run_start_mask(*columns))


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in ascending row order, and the dense rank of every row.

    The columns must contain non-negative integers.
    """
    index_bits = len(columns[0]).bit_length()
    digits = _to_radix_digits(columns, 63 - index_bits)
    order = _stable_argsort(digits[0], index_bits)
    for digit in digits[1:]:
        order = order[_stable_argsort(digit[order], index_bits)]
    is_run_start = run_start_mask(*(digit[order] for digit in digits))
    rank = np.empty_like(order)
    rank[order] = np.cumsum(is_run_start) - 1
    return order[np.flatnonzero(is_run_start)], rank


def _stable_argsort(digits: np.ndarray, index_bits: int) -> np.ndarray:
    """Return the indices that stably sort ``digits``.

    For values too wide for numpy's 16-bit radix sort, sorting packed (digit, index) keys is several times faster.
    """
    if digits.max(initial=0) < 1 << 16:
        return np.argsort(digits.astype(np.uint16), kind="stable")
    keys = digits << index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    keys &= (1 << index_bits) - 1
    return keys


def _to_radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> list[np.ndarray]:
    """Bit-pack the columns into a composite key and split it into ``digit_bits``-bit digits, lowest first."""
    digits = [np.zeros(len(columns[0]), np.int64)]
    free_bits = digit_bits
    for column in reversed(columns):
        values = column.astype(np.int64)
        width = int(column.max(initial=0)).bit_length()
        while width > free_bits:
            digits[-1] |= (values & ((1 << free_bits) - 1)) << (digit_bits - free_bits)
            digits.append(np.zeros_like(values))
            values >>= free_bits
            width, free_bits = width - free_bits, digit_bits
        values <<= digit_bits - free_bits
        digits[-1] |= values
        free_bits -= width
    return digits


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
