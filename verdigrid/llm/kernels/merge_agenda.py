"""Byte-pair encoding (BPE) with dropout over a SentencePiece vocabulary, vectorised over thousands of words.

As in SentencePiece, a priority queue (the agenda) holds the adjacent pairs that form a piece. The highest-scoring
pair is popped and merged, with ties going to the leftmost, and any newly formed pairs are pushed. With
BPE-dropout (Provilkov et al. 2020), a popped pair may be dropped instead of merged.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from verdigrid.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
    concat_ranges,
)
from verdigrid.llm.kernels.words import flatten_to_bytes

_EMPTY, _UNKNOWN = -1, -2
_NO_MERGE = np.iinfo(np.int32).max
# Segments shorter than one of these bucket widths are merged as rows of a padded matrix; longer ones use a heap.
_WIDTHS = (4, 8, 16, 64)


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback that uses a space as the word-start marker.

    ``pairs`` holds a key for every pair of pieces that merges into the piece ``merged`` with priority ``rank``.
    Character pairs that only occur inside longer pieces are also listed, with rank ``_NO_MERGE``.
    """

    spelling: pa.BinaryArray
    characters: dict[int, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[str, tuple[int, float]], byte_ids: list[int], vocab_size: int
    ) -> "PieceModel":
        """Build a model from the id and score of every normal piece and the ids of the 256 byte tokens."""
        piece_bytes = [b""] * vocab_size
        for byte_value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte_value])
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({score for _, score in pieces.values()})[::-1]
            )
        }
        merges = {}
        for piece, (piece_id, score) in pieces.items():
            piece_bytes[piece_id] = piece.encode()
            for pair in pairwise(piece):
                merges.setdefault(pair, (_EMPTY, _NO_MERGE))
            merges |= {
                (piece[:split], piece[split:]): (piece_id, ranks[score])
                for split in range(1, len(piece))
            }
        rows = [
            (_pair_key(pieces[a][0], pieces[b][0]), *merge)
            for (a, b), merge in merges.items()
            if a in pieces and b in pieces
        ]
        # Append a sentinel row for pairs that are not in the table (lookup index -1).
        pairs, merged, rank = np.array([*rows, (0, _EMPTY, _NO_MERGE)]).T
        characters = {
            ord(piece): piece_id
            for piece, (piece_id, _) in pieces.items()
            if len(piece) == 1
        }
        merged, rank, byte_ids = (
            np.array(values, np.int32) for values in (merged, rank, byte_ids)
        )
        return cls(
            pa.array(piece_bytes, pa.binary()),
            characters,
            byte_ids,
            pairs[:-1].copy(),
            merged,
            rank,
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _character_ids(self) -> np.ndarray:
        ids = np.full(0x110000, _UNKNOWN, np.int32)
        ids[list(self.characters)] = list(self.characters.values())
        return ids

    def encode(
        self, texts: pa.Array, seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token ids. Dropout is determined by the text's seed, the position and the piece."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        symbols = self._character_ids[
            np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        ]
        # Characters that are not adjacent in any piece can never merge, so split there into independent segments.
        pair_idx = np.append(self._find(symbols[:-1], symbols[1:]), -1)[: len(symbols)]
        pair_idx[offsets[offsets > 0] - 1] = -1
        stops = np.flatnonzero(pair_idx < 0) + 1
        lengths = np.diff(stops, prepend=0)
        starts = stops - lengths
        salts = (
            np.repeat(seeds - offsets[:-1], np.diff(np.searchsorted(starts, offsets)))
            + starts
        )

        for min_length, width in pairwise((2, *_WIDTHS)):
            bucket = np.flatnonzero((lengths >= min_length) & (lengths < width))
            positions = concat_ranges(starts[bucket], lengths[bucket])
            cells = concat_ranges(np.arange(len(bucket)) * width, lengths[bucket])
            matrix = np.full(len(bucket) * width, _EMPTY, np.int32)
            agenda = np.full(len(bucket) * width, -1)
            matrix[cells], agenda[cells] = symbols[positions], pair_idx[positions]
            self._merge_rows(matrix, agenda, width, salts[bucket], dropout)
            symbols[positions] = matrix[cells]
        for segment_idx in np.flatnonzero(lengths >= _WIDTHS[-1]):
            segment = slice(starts[segment_idx], stops[segment_idx])
            symbols[segment] = self._merge_by_heap(
                symbols[segment].tolist(), salts[segment_idx], dropout
            )
        return self._with_byte_fallback(
            symbols, *flatten_to_bytes(pa.array(prefixed, pa.string()))
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Ids with no text are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        pieces = self.spelling.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spelling)))
        ).fill_null(b"")
        joined = pc.binary_join(
            list_array(
                pieces, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_index.get_indexer(_pair_key(left.astype(np.int64), right))

    def _merge_rows(
        self,
        matrix: np.ndarray,
        agenda: np.ndarray,
        width: int,
        salts: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply merges in place to all rows of ``matrix`` in lockstep. Each row must end in at least one empty cell."""
        rank = self.rank[agenda]
        merged = self.merged[agenda]
        next_idx = np.arange(1, len(matrix) + 1)
        prev_idx = np.arange(-1, len(matrix) - 1)
        rows = np.arange(len(salts))
        while len(rows):
            column = rank.reshape(-1, width).take(rows, axis=0).argmin(axis=1)
            active = np.flatnonzero(rank[rows * width + column] != _NO_MERGE)
            rows, column = rows[active], column[active]
            left = rows * width + column
            rank[left] = _NO_MERGE
            left = left[
                ~compute_dropout_mask(salts[rows] + column, merged[left], dropout)
            ]
            right = next_idx[left]
            matrix[left], matrix[right], rank[right] = merged[left], _EMPTY, _NO_MERGE
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            for first, second in ((prev_idx[left], left), (left, successor)):
                pair_idx = self._find(matrix[first], matrix[second])
                rank[first], merged[first] = self.rank[pair_idx], self.merged[pair_idx]

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        rows = zip(self.pairs.tolist(), self.rank.tolist(), self.merged.tolist())
        return {
            pair: (rank, merged) for pair, rank, merged in rows if rank != _NO_MERGE
        }

    def _merge_by_heap(
        self, symbols: list[int], salt: np.int64, dropout: float
    ) -> list[int]:
        """Merge a single segment of any length using a heap. The result matches :meth:`_merge_rows`."""
        size, agenda, salt = len(symbols), [], int(salt)
        symbols, next_idx, prev_idx = (
            [*symbols, _EMPTY],
            list(range(1, size + 2)),
            list(range(-1, size)),
        )

        def push_candidate(left: int, right: int) -> None:
            if merge := self._merges.get(_pair_key(symbols[left], symbols[right])):
                heapq.heappush(
                    agenda,
                    (merge[0], left, right, merge[1], symbols[left], symbols[right]),
                )

        for position in range(size - 1):
            push_candidate(position, position + 1)
        while agenda:
            _, left, right, piece_id, *queued_pair = heapq.heappop(agenda)
            if queued_pair != [symbols[left], symbols[right]] or is_merge_dropped(
                salt + left, piece_id, dropout
            ):
                continue
            symbols[left], symbols[right] = piece_id, _EMPTY
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
        return symbols[:size]

    def _with_byte_fallback(
        self, symbols: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ids = np.full(len(data), _EMPTY, np.int32)
        ids[char_offsets[:-1]] = symbols
        unknown = np.flatnonzero(symbols == _UNKNOWN)
        fallback_idx = concat_ranges(
            char_offsets[unknown], char_offsets[unknown + 1] - char_offsets[unknown]
        )
        ids[fallback_idx] = self.byte_ids[data[fallback_idx]]
        token_idx = np.flatnonzero(ids >= 0)
        return list_array(ids[token_idx], np.searchsorted(token_idx, offsets))


def compute_dropout_mask(
    salted_positions: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of the merges to drop. A salted position is the text's seed plus the character position."""
    hashes = mix64(
        salted_positions.view(np.uint64) * GOLDEN_GAMMA + piece_ids.astype(np.uint64)
    )
    return hashes >> 32 < round(dropout * 2**32)


def is_merge_dropped(salted_position: int, piece_id: int, dropout: float) -> bool:
    """Scalar version of :func:`compute_dropout_mask`. For one merge, array overhead would far exceed the hash cost."""
    return mix64_scalar(salted_position * int(GOLDEN_GAMMA) + piece_id) >> 32 < round(
        dropout * 2**32
    )


def _pair_key(left, right):
    return left * 1_000_003 * 1_000_003 + right
