"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini 2017) that is queried without deserialising its file.

Each level stores the children of the previous level, grouped by context. Pointers to each context's first
child are already monotone. Word ids are made monotone by offsetting them by the last value of the previous
context, so a child lookup is a single successor search for that base plus the word id.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from verdigrid.llm.kernels.arrays import (
    run_start_mask,
    factorize_rows,
    lengths_to_offsets,
    find_run_starts,
)

_LOOKUP_BATCH_SIZE = 12_000
# If a batch of searches spans at most this many values per search, decode that range once for the whole batch.
_VALUES_PER_SEARCH = 8
_ONE = np.uint64(1)
# Lookup table with the position of the n-th set bit of every byte value.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


class PackedIntegers:
    """A bit-packed array of fixed-width non-negative integers."""

    def __init__(self, sections: Iterator[np.ndarray]) -> None:
        self.width = int(next(sections)[0])
        words = next(sections)
        self._octets = np.ndarray(8 * len(words) - 7, "<u8", words, strides=(1,))

    @staticmethod
    def sections(values: np.ndarray, width: int | None = None) -> list[np.ndarray]:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        # A block of 64 values fills exactly ``width`` words, so each position can be packed across all blocks at once.
        blocks = np.pad(np.asarray(values, "<u8"), (0, -len(values) % 64)).reshape(
            -1, 64
        )
        words = np.zeros((width + 1, len(blocks)), "<u8")
        for position, column in enumerate(blocks.T.copy() if width else ()):
            word_idx, bit_offset = divmod(position * width, 64)
            words[word_idx] |= column << bit_offset
            if bit_offset + width > 64:
                words[word_idx + 1] = column >> (64 - bit_offset)
        return [np.array([width], "<u8"), np.pad(words[:width].T.ravel(), (0, 1))]

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros_like(index)
        bit_offset = index * self.width
        return (self._octets[bit_offset >> 3].view(np.int64) >> (bit_offset & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing integer sequence with bit-packed low bits and unary-coded high bits."""

    def __init__(self, sections: Iterator[np.ndarray]) -> None:
        self.count, self.last = map(int, next(sections))
        self._low = PackedIntegers(sections)
        self._high = next(sections)
        self._ones, self._zeros = next(sections).view("<u4").reshape(2, -1)

    @staticmethod
    def sections(values: np.ndarray) -> list[np.ndarray]:
        count = len(values)
        last = int(values.max(initial=0))
        width = max((last // max(count, 1)).bit_length() - 1, 0)
        bits = np.zeros(count + (last >> width) + 1, np.uint8)
        bits[(values >> width) + np.arange(count)] = 1
        high = _words(bits)
        ones = lengths_to_offsets(np.bitwise_count(high))[:-1]
        directory = (
            np.concatenate([ones, 64 * np.arange(len(high)) - ones])
            .astype("<u4")
            .view("<u8")
        )
        low = PackedIntegers.sections(values & ((1 << width) - 1), width)
        return [np.array([count, last], "<u8"), *low, high, directory]

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._select(index, ones=True) - index) << self._low.width | self._low[
            index
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        clipped = np.minimum(targets, self.last)
        high = clipped >> self._low.width
        low = clipped & ((1 << self._low.width) - 1)
        max_high = high.max(initial=0)
        first, end = self._with_high_parts(high.min(initial=max_high), max_high)
        if end - first <= _VALUES_PER_SEARCH * len(targets):
            values = self[np.arange(first, end)]
            index = np.searchsorted(values, targets)
            return first + index, np.append(values, -1)[index] == targets
        first, end = self._with_high_parts(high, high)
        for bit in reversed(range(int((end - first).max(initial=0)).bit_length())):
            active = np.flatnonzero(end - first >= 1 << bit)
            start = first[active]
            first[active] = start + (
                self._low[start + ((1 << bit) - 1)] < low[active]
            ) * (1 << bit)
        exceeds_max = targets > self.last
        return np.where(exceeds_max, self.count, first), ~exceeds_max & (
            first < end
        ) & (self._low[first] == low)

    def _with_high_parts(
        self, min_high: np.ndarray, max_high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of the values whose high bits are in ``[min_high, max_high]``.

        The n-th zero bit terminates the bucket of values whose high bits equal n.
        """
        zero_ranks = np.stack([np.maximum(min_high - 1, 0), max_high])
        first, end = self._select(zero_ranks, ones=False) - zero_ranks
        return first * (min_high > 0), end

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the set bit with each zero-based ``rank``, or the unset bit if ``ones`` is False."""
        directory = self._ones if ones else self._zeros
        max_rank = rank.max(initial=0)
        first, last = (
            np.searchsorted(
                directory, np.uint32([rank.min(initial=max_rank), max_rank]), "right"
            )
            - 1
        )
        if rank.size > last - first:
            # With at least one query per word on average, a linear scan is faster than searching for each rank.
            words = self._high[first : last + 1]
            bits = np.unpackbits(
                (words if ones else ~words).view(np.uint8), bitorder="little"
            )
            return (
                np.flatnonzero(bits.view(bool))[rank - int(directory[first])]
                + 64 * first
            )
        word_idx = np.searchsorted(directory, rank.astype(np.uint32), "right") - 1
        word = self._high[word_idx] if ones else ~self._high[word_idx]
        local_rank = (rank - directory[word_idx]).astype(np.uint8)
        position = 64 * word_idx
        for half_width in (32, 16, 8):
            popcount = np.bitwise_count(word & ((_ONE << half_width) - _ONE))
            in_upper_half = (local_rank >= popcount).view(np.uint8)
            local_rank = local_rank - popcount * in_upper_half
            shift = in_upper_half * np.uint8(half_width)
            word, position = word >> shift, position + shift
        return position + _SELECT_IN_BYTE[word.astype(np.uint8), local_rank]


class Trie:
    """A zero-copy view of a buffer produced by :meth:`serialise`. Values are decoded on demand."""

    def __init__(self, buffer) -> None:
        words = np.frombuffer(buffer, "<u8")
        num_sections = int(words[0])
        sections = iter(
            np.split(
                words[1 + num_sections :],
                np.cumsum(words[1:num_sections].astype(np.int64)),
            )
        )
        self._levels = [
            (
                EliasFano(sections),
                EliasFano(sections),
                [PackedIntegers(sections) for _ in range(num_columns)],
            )
            for num_columns in next(sections).tolist()
        ]

    @staticmethod
    def serialise(levels: Sequence[tuple[np.ndarray, ...]]) -> bytes:
        """Serialise levels of (parent, word, *values), sorted by parent and word. Word ids start at 1; the root is 0."""
        sections = [np.array([len(level) - 2 for level in levels], "<u8")]
        num_contexts = 1
        for parent, word, *values in levels:
            deltas = np.diff(word, prepend=0)
            context_starts = find_run_starts(parent)
            deltas[context_starts] = word[context_starts]
            sections += EliasFano.sections(
                lengths_to_offsets(np.bincount(parent, minlength=num_contexts))
            )
            sections += EliasFano.sections(lengths_to_offsets(deltas))
            sections += [
                section
                for column in values
                for section in PackedIntegers.sections(column)
            ]
            num_contexts = len(word)
        return np.concatenate(
            [np.array([len(sections), *map(len, sections)], "<u8"), *sections]
        ).tobytes()

    def walk(self, *words: np.ndarray) -> list[np.ndarray]:
        """Look up each row of ``words`` from the root and return every level's values, or 0 from the first miss on."""
        # Sorting makes rows with a common prefix adjacent, and batches of a few thousand rows fit in the CPU cache.
        unique_rows, inverse = factorize_rows(*words)
        batches = np.array_split(
            unique_rows, len(unique_rows) // _LOOKUP_BATCH_SIZE + 1
        )
        results = [
            self._walk_sorted(*(word[batch] for word in words)) for batch in batches
        ]
        return [np.concatenate(column)[inverse] for column in zip(*results)]

    def _walk_sorted(self, *words: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(words[0]))
        node = np.zeros(len(words[0]), np.int64)
        results = []
        for (pointers, children, columns), word in zip(self._levels, words):
            context_idx, contexts = _factorize_runs(node)
            base, upper_bound = children[
                pointers[np.stack([contexts, contexts + 1])]
            ].take(context_idx, axis=1)
            targets = base + word[rows]
            in_range = np.flatnonzero((targets > base) & (targets <= upper_bound))
            target_idx, targets = _factorize_runs(targets[in_range])
            index, is_match = children.successor(targets)
            matched = np.flatnonzero(is_match[target_idx])
            # Subtract 1 because the sequence has a leading 0, the base of the first context.
            rows = rows[in_range[matched]]
            node = index[target_idx[matched]] - 1
            for column in columns:
                results.append(np.zeros(len(word), np.int64))
                results[-1][rows] = column[node]
        return results


def _factorize_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and each run's value, for runs of equal non-negative integers."""
    is_run_start = run_start_mask(values)
    return np.cumsum(is_run_start) - 1, values[np.flatnonzero(is_run_start)]


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with a padding word so that an 8-byte read at any offset stays in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
