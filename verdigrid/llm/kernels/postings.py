"""Positional posting lists and phrase search for one corpus segment."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdigrid.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

# Approximate limit on the candidates (occurrences of each phrase's rarest term) checked per batch.
CANDIDATES_AT_ONCE = 1 << 19

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_postings(words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and their delta-encoded positions. Each list starts with an absolute position."""
    encoded = pc.dictionary_encode(words)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = (
        np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))) & _POSITION_MASK
    ).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return encoded.dictionary, list_array(gaps, offsets)


@dataclass(frozen=True)
class Postings:
    """Posting lists for ``terms`` as one sorted array of ``keys``: term id in the high bits, position in the low bits.

    The keys of term ``i`` are ``keys[offsets[i]:offsets[i + 1]]``. The array has a sentinel at each end.
    """

    terms: pa.Array
    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, gaps: pa.ListArray) -> "Postings":
        lengths = gaps.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        gap_sums = lengths_to_offsets(gaps.flatten().to_numpy())
        keys = gap_sums[1:] + np.repeat(
            (np.arange(len(terms)) << _POSITION_BITS) - gap_sums[offsets[:-1]], lengths
        )
        return cls(terms, np.concatenate([[-1 << 62], keys, [1 << 62]]), offsets + 1)

    def matches(
        self, phrases: pa.ListArray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (phrase index, start, stop) for the minimal spans that match each phrase.

        A matching span contains the phrase's words in order, with at most ``slop`` other words between them.
        """
        offsets = lengths_to_offsets(phrases.value_lengths().to_numpy())
        term_ids = (
            pc.index_in(phrases.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        frequency = np.append(np.diff(self.offsets), 0)[term_ids]
        rarest_first = np.lexsort((frequency, offsets_to_segment_ids(offsets)))
        anchors = rarest_first[offsets[:-1]]
        counts = frequency[anchors]
        for first, stop in pairwise(
            [*find_run_starts(np.cumsum(counts) // CANDIDATES_AT_ONCE), len(counts)]
        ):
            phrase_ids = np.repeat(np.arange(first, stop), counts[first:stop])
            positions = (
                self.keys[
                    concat_ranges(
                        self.offsets[term_ids[anchors[first:stop]]], counts[first:stop]
                    )
                ]
                & _POSITION_MASK
            )
            phrase_ids, positions = self._intersect(
                phrase_ids, positions, term_ids, rarest_first, offsets, slop
            )
            start = self._walk(
                positions, anchors[phrase_ids], offsets[phrase_ids], term_ids, -1
            )
            end = (
                self._walk(
                    positions,
                    anchors[phrase_ids],
                    offsets[phrase_ids + 1] - 1,
                    term_ids,
                    1,
                )
                + 1
            )
            within_slop = end - start <= np.diff(offsets)[phrase_ids] + slop
            yield _find_minimal_spans(
                phrase_ids[within_slop], start[within_slop], end[within_slop]
            )

    def _intersect(
        self,
        phrase_ids: np.ndarray,
        positions: np.ndarray,
        term_ids: np.ndarray,
        rarest_first: np.ndarray,
        offsets: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the anchor positions where every other term is within ``slop`` of its offset, checking rarest first."""
        lengths, rank = np.diff(offsets), 1
        while len(active := np.flatnonzero(lengths[phrase_ids] > rank)):
            phrase_start = offsets[phrase_ids[active]]
            word_idx = rarest_first[phrase_start + rank]
            shift = word_idx - rarest_first[phrase_start]
            base = term_ids[word_idx] << _POSITION_BITS
            min_key = base + positions[active] + shift - slop * (shift < 0)
            unmatched = active[
                self.keys[np.searchsorted(self.keys, np.maximum(min_key, base))]
                > min_key + slop
            ]
            phrase_ids = np.delete(phrase_ids, unmatched)
            positions = np.delete(positions, unmatched)
            rank = rank + 1
        return phrase_ids, positions

    def _walk(
        self,
        positions: np.ndarray,
        word_idx: np.ndarray,
        last_idx: np.ndarray,
        term_ids: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Greedily match each word after ``word_idx``, in direction ``step``, to its nearest occurrence.

        Return the position of word ``last_idx``, or a far out-of-range value if a word has no such occurrence.
        """
        positions = positions.copy()
        word_idx = word_idx.copy()
        while len(
            active := np.flatnonzero(
                (word_idx != last_idx) & (positions >> _POSITION_BITS == 0)
            )
        ):
            word_idx[active] += step
            base = term_ids[word_idx[active]] << _POSITION_BITS
            key_idx = np.searchsorted(
                self.keys, base + positions[active], "right" if step > 0 else "left"
            ) - (step < 0)
            positions[active] = self.keys[key_idx] - base
        return positions


def _find_minimal_spans(
    phrase_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate spans and drop any that contain another. Starts and stops must be non-decreasing per phrase."""
    distinct = find_run_starts(phrase_ids, start, stop)
    phrase_ids = phrase_ids[distinct]
    start = start[distinct]
    stop = stop[distinct]
    same_phrase = phrase_ids[1:] == phrase_ids[:-1]
    non_minimal = np.zeros(len(phrase_ids), bool)
    non_minimal[1:] |= same_phrase & (start[1:] == start[:-1])
    non_minimal[:-1] |= same_phrase & (stop[1:] == stop[:-1])
    return phrase_ids[~non_minimal], start[~non_minimal], stop[~non_minimal]
