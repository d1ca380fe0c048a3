"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

The index stores one entry per BWT run: its row range, the suffix array samples at both ends
(Gagie, Navarro and Prezza 2018) and a threshold relative to the previous run of the same byte (Bannai,
Gagie and I 2020). The full suffix array is discarded after construction.
"""

import numpy as np

from verdigrid.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from verdigrid.llm.kernels.words import octets

# Patterns are split into chunks that are processed in lockstep; each chunk resolves this many positions.
_STRIP = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must be 9-bit values ending in a unique 0 sentinel."""
    size, prefix_length = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << 9 | padded[offset : offset + size]
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        rank[reordered] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class RunLengthIndex:
    """A run-length BWT index of ``text`` that reports match lengths of up to ``limit`` bytes."""

    def __init__(self, text: np.ndarray, limit: int) -> None:
        symbols = np.append(text.astype(np.uint16) + 1, np.uint16(0))
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self.limit = limit
        self.size = len(symbols)
        self.text = octets(text, limit)

        # Sort runs by byte and then by row, which is the order of their target rows under the LF mapping.
        run_starts = find_run_starts(bwt)
        order = np.argsort(bwt[run_starts], kind="stable")
        lengths = np.diff(run_starts, append=self.size)[order]
        self.head = run_starts[order]
        self.tail = run_starts[order] + lengths - 1
        self.head_sample, self.tail_sample = suffixes[self.head], suffixes[self.tail]
        self.shift = lengths_to_offsets(lengths)[:-1] - self.head

        # Between two runs of the same byte, rows from the minimum LCP onwards match the later run at least as well.
        run_symbols = bwt[self.head].astype(np.int64)
        later_runs = np.flatnonzero(run_symbols[1:] == run_symbols[:-1]) + 1
        lcp = _common_prefix_lengths(
            self.text, suffixes, self.text, np.roll(suffixes, 1), limit
        )
        self.threshold = run_symbols * self.size
        self.threshold[later_runs] += _range_argmin(
            lcp, self.tail[later_runs - 1] + 1, self.head[later_runs] + 1
        )

    @property
    def runs(self) -> int:
        return len(self.head)

    def matching_statistics(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the text starting at each pattern byte, capped at the limit."""
        pointers = self._pointers(patterns, offsets)
        pattern_octets = octets(patterns, self.limit)
        position = np.arange(len(patterns))
        # Where pointers are consecutive, a match is one byte longer than the next one, so only the rest are compared.
        extends_next = (np.diff(pointers, append=-1) == 1) & (
            self.text[pointers].astype(np.uint8) == patterns
        )
        breaks = np.flatnonzero(~extends_next)
        ends = breaks + _common_prefix_lengths(
            pattern_octets, breaks, self.text, pointers[breaks], self.limit
        )
        ends = np.minimum(
            np.repeat(ends, np.diff(breaks, prepend=-1)),
            np.repeat(offsets[1:], np.diff(offsets)),
        )
        return np.minimum(ends - position, self.limit)

    def _pointers(self, patterns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scan the patterns backwards and return, for each byte, a text position where its longest match starts."""
        chunk_counts = -(-np.diff(offsets) // _STRIP)
        pattern_ids = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
        starts = offsets[pattern_ids] + _STRIP * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = np.minimum(_STRIP + self.limit - 1, offsets[pattern_ids + 1] - starts)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]

        keys = (patterns.astype(np.int64) + 1) * self.size
        pointers = np.zeros(len(patterns), np.int64)
        rows = np.zeros(len(starts), np.int64)
        samples = np.full(len(starts), self.size - 1)
        for step in range(lengths.max(initial=0) - 1, -1, -1):
            num_active = np.searchsorted(-lengths, -step)
            position = starts[:num_active] + step
            row = rows[:num_active]
            run = np.searchsorted(self.threshold, keys[position] + row, "right") - 1
            head, tail = self.head[run], self.tail[run]
            sample = np.where(row > tail, self.tail_sample[run], samples[:num_active])
            samples[:num_active] = (
                np.where(row < head, self.head_sample[run], sample) - 1
            )
            rows[:num_active] = (
                np.minimum(np.maximum(row, head), tail) + self.shift[run]
            )
            if step < _STRIP:
                pointers[position] = samples[:num_active]
        return pointers % self.size


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length at each pair of positions, capped at ``limit`` bytes.

    ``left`` and ``right`` are arrays returned by :func:`octets`, so 8 bytes are compared at a time.
    """
    lengths = np.full(len(left_pos), limit)
    active = np.arange(len(left_pos))
    for offset in range(0, limit, 8):
        xor = left[left_pos[active] + offset] ^ right[right_pos[active] + offset]
        mismatched = xor != 0
        diff_bits = xor[mismatched]
        lengths[active[mismatched]] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        ).astype(np.int64)
        active = active[~mismatched]
    return np.minimum(lengths, limit)


def _range_argmin(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the index of each range's minimum, using a sparse table with only one level in memory at a time."""
    table = values << 32 | np.arange(len(values))
    query_levels = np.frexp(stops - starts)[1] - 1
    minima = np.zeros(len(starts), np.int64)
    for level in range(query_levels.max(initial=-1) + 1):
        span = 1 << level
        query_idx = np.flatnonzero(query_levels == level)
        minima[query_idx] = np.minimum(
            table[starts[query_idx]], table[stops[query_idx] - span]
        )
        table = np.minimum(table[:-span], table[span:])
    return minima & 0xFFFFFFFF
