"""Fixture that lowers size limits so small inputs exercise the large-corpus code paths."""

import pytest

SMALL_LIMITS = {
    "parcels.FAN_OUT": 4,
    "frames.HOT_KEYS": 2,
    "components.SHARE_LINKS": 10,
    "repeated_passages.PIECE_BYTES": 400,
    "repeated_passages.SLAB_BYTES": 8000,
    "repeated_passages.LANE_COPIES": 3,
    "near_duplicates.BLOCK_TEXTS": 3,
    "neighbours.QUERY_BLOCK": 20,
    "token_files.FILE_TEXT_BYTES": 20_000,
    "token_files.BLOCK_TEXT_BYTES": 1500,
    "language_model.SLAB_TEXT_BYTES": 8000,
    "language_model.SHARD_ENTRIES": 2000,
    "collocations.PORTION_BYTES": 2000,
    "phrase_index.SEGMENT_BYTES": 6000,
    "kernels.postings.CANDIDATES_AT_ONCE": 50,
}


@pytest.fixture
def small_limits(monkeypatch):
    for name, limit in SMALL_LIMITS.items():
        monkeypatch.setattr(f"verdigrid.llm.{name}", limit)
