"""Test repeated passage removal against a brute-force sliding window, and the index against naive substring search."""

import hashlib
import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    mutate_text,
    frame,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from verdigrid.llm import jobs
from verdigrid.llm.kernels.arrays import lengths_to_offsets
from verdigrid.llm.kernels.run_index import RunLengthIndex
from verdigrid.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window_size=50):
    """Yield the document id, removed spans and remaining bytes for each row."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - window_size + 1):
            first_seen.setdefault(data[start : start + window_size], sort_key)
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if first_seen[data[start : start + window_size]] < sort_key:
                removed_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


@settings(max_examples=150, deadline=None)
@given(
    st.text("abc", max_size=80),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1),
    st.integers(1, 20),
)
def test_matching_statistics_return_longest_match_lengths(text, patterns, max_length):
    index = RunLengthIndex(np.frombuffer(text.encode(), np.uint8), max_length)
    data = np.frombuffer("".join(patterns).encode(), np.uint8)
    expected = [
        max(
            length
            for length in range(min(max_length, len(pattern) - start) + 1)
            if pattern[start : start + length] in text
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        index.matching_statistics(
            data, lengths_to_offsets(list(map(len, patterns)))
        ).tolist()
        == expected
    )


def test_index_run_count_stays_nearly_constant_for_repeated_text():
    data = np.frombuffer(generate_text(1, 300).encode(), np.uint8)
    assert (
        RunLengthIndex(np.tile(data, 30), 50).runs <= RunLengthIndex(data, 50).runs + 10
    )


def test_edge_cases_match_brute_force(spark, small_limits):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 3000)
    window_text = "".join(map(chr, range(48, 98)))
    texts = [
        f"{generate_text(seed, 12)} {passage} {generate_text(seed % 3, 12)}"
        for seed in range(10, 40)
    ]
    texts += [
        long_text,
        mutate_text(long_text, 1, 60),
        mutate_text(mutate_text(long_text, 1, 60), 2, 30),
        *make_edge_case_texts(),
        *make_edge_case_texts(),
    ]
    # Boundary cases: exactly one window, one byte short of a window, and a window split across two documents.
    texts += [
        window_text,
        f"!{window_text}!",
        window_text[:-1],
        window_text[:25],
        window_text[25:],
        generate_text(3, 30) * 3,
    ]
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    rows += [
        (None, passage),
        (5000, generate_text(4, 30)),
        (5000, generate_text(4, 30)),
        (5000, passage),
        (2**62, generate_text(4, 30)),
    ]
    result = remove_repeated_passages(frame(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(brute_force(rows))
    assert preserves_conflicting_columns(result)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(rows, brute_force(rows))
    }
    assert {
        row[:5]
        for row in jobs.repeated_passages(spark, get_sample_dir("sf0.001")).collect()
    } == expected
