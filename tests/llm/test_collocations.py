"""Test rolled-up phrase counts and collocation scores against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    run_reference_sql,
    frame,
    make_edge_case_texts,
    generate_text,
    get_sample_dir,
    words_of,
)
from verdigrid.llm import jobs
from verdigrid.llm.collocations import collocations, count_phrases
from verdigrid.llm.definitions import RANKED_COLLOCATIONS_SQL

TEXTS_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})
COUNTS_SCHEMA = "lang STRING, phrase STRING, words INT, count BIGINT"


def brute_force_counts(rows, max_words, min_count):
    counts = Counter()
    for text, lang in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for start in range(len(words)):
                sizes = range(min(max_words, len(words) - start) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start : start + size])
                    for size in sizes
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def brute_force_ranking(counts, top_k, nested_percent):
    nested_phrases = {
        (lang, *words[start:stop])
        for (lang, *words), count in counts.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + bool(start))
        if 100 * count >= nested_percent * counts[lang, *words[start:stop]]
    }
    scored = []
    for (lang, *words), freq in counts.items():
        if len(words) > 1 and (lang, *words) not in nested_phrases:
            total, splits = counts[(lang,)], range(1, len(words))
            split_counts = [
                (counts[lang, *words[:split]], counts[lang, *words[split:]])
                for split in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * freq * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


def make_edge_case_rows():
    rng = random.Random(3)
    phrases = [
        "New York",
        "new york city",
        "a b c d e f g",
        "Über\x01 all",
        "x\x00 y",
        "x y",
        "on. The",
        "one\ttwo  3",
    ]
    rows = [
        (
            " ".join(
                rng.choice(
                    [generate_text(seed * 99 + k, 3), *phrases, *",;:!?\n\x0b\x0c\r"]
                )
                for k in range(40)
            ),
            lang,
        )
        for seed, lang in enumerate(["en", "en", "de", None, "und", ""] * 10)
    ]
    return [
        *rows,
        *rows[:3],
        *((text, "en") for text in make_edge_case_texts()),
        ("la " * 30_000, "long"),
        ("rare words", "few"),
    ]


@pytest.mark.parametrize(("max_words", "sieve_bits"), [(5, 1 << 28), (3, 64)])
def test_edge_cases_match_brute_force_for_any_prefilter_size(
    spark, small_limits, monkeypatch, max_words, sieve_bits
):
    monkeypatch.setattr("verdigrid.llm.collocations.SIEVE_BITS", sieve_bits)
    rows = make_edge_case_rows()
    counts_df = count_phrases(frame(spark, rows, TEXTS_SCHEMA), max_words, 4)
    expected = brute_force_counts(rows, max_words, 4)
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in expected.items()
    )
    for top_k, nested_percent in ((1000, 100), (7, 60)):
        ranked = sorted(
            map(tuple, collocations(counts_df, top_k, nested_percent).collect())
        )
        assert ranked == list(brute_force_ranking(expected, top_k, nested_percent))


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq, total = 10**13 + 7, 10**17 + 3
    counts = {
        (): total,
        ("x",): 3 * freq + 1,
        ("y",): 9 * freq,
        ("z",): 5 * freq,
        ("x", "y"): 3 * freq,
        ("y", "z"): 5 * freq - 1,
    }
    counts = {
        ("en", *words): count
        for words, count in (counts | {("x", "y", "z"): freq}).items()
    }
    rows = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in counts.items()
    ]
    ranked = sorted(
        map(tuple, collocations(spark.createDataFrame(rows, COUNTS_SCHEMA)).collect())
    )
    assert ranked == list(brute_force_ranking(counts, 2000, 100))
    assert ranked[-1][2:] == ("x y z", freq, 3 * freq + 1, 5 * freq - 1, total, 666_666)


def test_empty_table(spark):
    assert collocations(count_phrases(frame(spark, [], TEXTS_SCHEMA))).collect() == []


def test_job_matches_reference_sql(spark):
    expected = run_reference_sql(RANKED_COLLOCATIONS_SQL)
    assert (
        expected
        and sorted(
            map(tuple, jobs.ranked_collocations(spark, get_sample_dir()).collect())
        )
        == expected
    )
