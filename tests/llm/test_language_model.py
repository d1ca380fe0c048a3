"""Test the trigram model against a count-based reference, and its succinct data structures against NumPy arrays."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    mutate_text,
    frame,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    words_of,
)
from verdigrid.llm import jobs
from verdigrid.llm.kernels.elias_fano import EliasFano, PackedIntegers, Trie
from verdigrid.llm.language_model import QUANTIZATION_STEPS_PER_BIT, LanguageModel

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, discount):
        self.discount = discount
        self.counts = Counter()
        self.totals = Counter()
        self.kept = Counter()
        for text in texts:
            tokens = [START, *words_of(text), END]
            self.counts.update(
                [
                    *zip(tokens[1:]),
                    *zip(tokens, tokens[1:]),
                    *zip(tokens, tokens[1:], tokens[2:]),
                ]
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kept[ngram[:-1]] += count - discount
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def chance(self, *ngram):
        def quantize(value):
            return value and 2 ** (
                -math.ceil(-math.log2(value) * QUANTIZATION_STEPS_PER_BIT - 1e-9)
                / QUANTIZATION_STEPS_PER_BIT
            )

        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.totals[()] + 0.1 * (len(self.words) + 1)
            )
        total = self.totals[ngram[:-1]] or 1
        discounted_prob = max(self.counts[ngram] - self.discount, 0) / total
        backoff = 1 - self.kept[ngram[:-1]] / total
        return quantize(discounted_prob) + quantize(backoff) * self.chance(*ngram[1:])

    def scores(self, text):
        tokens = [START, *words_of(text), END]
        unigram_score = sum(math.log10(self.chance(token)) for token in tokens[1:])
        trigram_score = sum(
            math.log10(self.chance(*tokens[max(i - 2, 0) : i + 1]))
            for i in range(1, len(tokens))
        )
        return (
            len(tokens) - 1,
            sum((token,) in self.counts for token in tokens[1:]),
            unigram_score,
            trigram_score,
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 2**45) | st.integers(0, 300), max_size=200),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_access_and_successor(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.concatenate([np.array(targets, np.int64), values, values + 1])
    sequence = EliasFano(iter(EliasFano.sections(values)))
    index, is_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("asked", [3, 40, 20_000])
def test_elias_fano_sparse_and_dense_queries_on_long_sequence(asked):
    rng = np.random.default_rng(asked)
    values = np.cumsum((rng.zipf(1.5, 50_000) - 1) % 2**20)
    sequence = EliasFano(iter(EliasFano.sections(values)))
    positions = rng.integers(5_000, len(values), asked)
    targets = values[positions] + rng.integers(-1, 2, asked)
    index, is_match = sequence.successor(targets)
    assert sequence[positions].tolist() == values[positions].tolist()
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("count", [0, 1, 64, 200])
def test_packed_integers_round_trip_at_every_bit_width(count):
    for width in range(58):
        values = np.random.default_rng(width).integers(0, 1 << width, count)
        packed = PackedIntegers(iter(PackedIntegers.sections(values, width)))
        assert packed[np.arange(count)].tolist() == values.tolist()


def test_trie_lookup_distinguishes_contexts():
    levels = [
        ([0, 0], [3, 9]),
        ([0, 0, 1], [2, 5, 1], [10, 20, 30]),
        ([1, 2], [7, 7], [40, 50]),
    ]
    trie = Trie(Trie.serialise([tuple(map(np.array, level)) for level in levels]))
    paths = np.array(
        [(3, 5, 7), (9, 1, 7), (3, 2, 7), (3, 6, 7), (9, 0, 7), (4, 1, 7), (3, 5, 14)]
    ).T
    assert [column.tolist() for column in trie.walk(*paths)] == [
        [20, 30, 10, 0, 0, 0, 20],
        [40, 50, 0, 0, 0, 0, 0],
    ]


def test_edge_cases_match_reference_model(spark, small_limits, tmp_path):
    base_text, discount = generate_text(1, 300), 0.75
    train_texts = [
        *make_edge_case_texts(),
        base_text,
        base_text,
        generate_text(2, 6000),
        *(f"of The {generate_text(seed, 40)} of the" for seed in range(60)),
    ]
    reference = ReferenceModel(train_texts, discount)
    LanguageModel.fit(frame(spark, enumerate(train_texts)), str(tmp_path), discount)
    rows = [
        *enumerate(
            [
                *train_texts,
                mutate_text(base_text, 1, 20),
                generate_text(99, 200),
                "never seen",
            ]
        ),
        (None, "of the"),
    ]
    actual = (
        LanguageModel.load(spark, str(tmp_path))
        .score(frame(spark, [*rows, rows[9]]))
        .collect()
    )
    assert len(actual) == len(rows) + 1
    for row in actual:
        assert row[1:] == pytest.approx(reference.scores(dict(rows)[row.doc_id]))
    assert (
        0.95
        < sum(
            reference.chance("of", "the", word)
            for word in [*reference.words, "unknown"]
        )
        <= 1
    )


def test_singleton_ngrams_score_above_unseen_ngrams_by_default(spark):
    train_texts = ["a b c", "d b e"]
    # The first text occurs once in the training data, the second shares only its bigrams, and the third only its unigrams.
    texts = ["a b c", "a b e", "c b a"]
    reference = ReferenceModel(train_texts, 0.75)
    model = LanguageModel.fit(frame(spark, enumerate(train_texts)))
    seen, recombined, unseen = rows = sorted(
        model.score(frame(spark, enumerate(texts))).collect()
    )
    assert seen.score > recombined.score > unseen.score
    for row, text in zip(rows, texts):
        assert row[1:] == pytest.approx(reference.scores(text))


def test_empty_tables(spark):
    model = LanguageModel.fit(frame(spark, []))
    assert model.score(frame(spark, [])).collect() == []
    assert model.score(frame(spark, [(1, "some words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        (text for doc_id, text in texts.items() if doc_id not in held_out_ids), 0.75
    )
    result = jobs.language_model_scores(spark, get_sample_dir()).collect()
    held_out_rows = [row for row in result if row.held_out]
    assert (
        len(result) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    for row in held_out_rows:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(texts[row.doc_id])
        )
        assert row.train_tokens == reference.totals[()]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
