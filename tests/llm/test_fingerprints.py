"""Test weighted MinHash collision rates against exact generalised Jaccard similarity."""

import math
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    mutate_text,
    frame,
    make_edge_case_texts,
    generate_text,
    uses_python_udf,
    get_sample_dir,
    read_sample_rows,
)
from verdigrid.llm import jobs
from verdigrid.llm.fingerprints import fingerprints, estimate_similarity
from verdigrid.llm.staging import observed


@pytest.fixture
def sampling(monkeypatch) -> Mock:
    """Spy on ``observed`` to capture the sampling plan, which is no longer visible in the result's plan."""
    monkeypatch.setattr(
        "verdigrid.llm.fingerprints.observed", spy := Mock(wraps=observed)
    )
    return spy


def reference_fingerprint(text, num_samples):
    """Run the published consistent weighted sampling algorithm term by term, using the same hashes as the operator."""

    def spark_hash(*values):
        state = 42
        for value in values:
            state = xxh64_intdigest(
                (
                    value.encode()
                    if isinstance(value, str)
                    else value.to_bytes(8, "little")
                ),
                state,
            )
        return state

    def sample_term(term, weight, sample_index):
        bits = spark_hash(spark_hash(0, *term) ^ sample_index)
        u1, u2 = (
            ((hash_value >> 32) + 0.5) / 2**32
            for hash_value in (spark_hash(bits), bits)
        )
        u3, u4 = (((bits >> shift & 0xFFFF) + 0.5) / 2**16 for shift in (16, 0))
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        step = math.floor(math.log(weight) / r + beta)
        return (
            c / math.exp(r * (step - beta + 1)),
            f"{spark_hash(bits, step) & 0xFFFF:04x}",
        )

    term_counts = Counter(list(pairwise(text.split())) or [tuple(text.split())])
    return "".join(
        min(sample_term(*entry, i) for entry in term_counts.items())[1]
        for i in range(num_samples)
    )


@pytest.mark.parametrize("ceiling", [20, 4, 1])
def test_fingerprints_match_reference_for_any_ceiling(spark, monkeypatch, ceiling):
    monkeypatch.setattr("verdigrid.llm.fingerprints._CEILING", ceiling)
    rows = [
        *enumerate(
            [
                "",
                "one",
                "a b " * 50,
                *(generate_text(seed, 30 * seed) for seed in range(1, 9)),
            ]
        ),
        (None, "x y z"),
    ]
    result_df = fingerprints(frame(spark, rows), 32)
    assert Counter(result_df.collect()) == Counter(
        (doc_id, reference_fingerprint(text, 32)) for doc_id, text in rows
    )
    assert not uses_python_udf(result_df)


def generalised_jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    base_text = generate_text(1, 400)
    num_samples = 4096
    # The first three pairs have the same words and differ only in term weights.
    pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a b c", "a b c " * 4),
        ("a " * 700, "a " * 1000),
    ]
    pairs += [
        (base_text, mutate_text(base_text, 1, 40)),
        (base_text, mutate_text(base_text, 2, 250)),
        (base_text, generate_text(2, 400)),
        ("x y", "z"),
    ]
    rows = list(enumerate(text for pair in pairs for text in pair))
    signatures = dict(
        fingerprints(frame(spark, rows), num_samples, term_words=1).collect()
    )
    pairs_df = spark.createDataFrame(
        [(signatures[2 * n], signatures[2 * n + 1]) for n in range(len(pairs))],
        "a STRING, b STRING",
    )
    for pair, (rate,) in zip(
        pairs, pairs_df.select(estimate_similarity(F.col("a"), F.col("b"))).collect()
    ):
        expected = generalised_jaccard(*pair)
        assert (
            abs(rate - expected)
            <= 4 * math.sqrt(expected * (1 - expected) / num_samples) + 1 / num_samples
        )


def test_edge_cases(spark, sampling):
    long_text = generate_text(1, 60_000)
    rows = [
        *enumerate(
            [*make_edge_case_texts(), long_text, long_text, "Two words", "words Two"]
        ),
        (None, "one"),
        (3, "one"),
        (4, "other"),
    ]
    result_df = fingerprints(frame(spark, rows))
    actual = result_df.collect()
    signatures = dict(actual)
    assert (
        not uses_python_udf(sampling.call_args.args[0]) and len(actual) == len(rows) - 1
    )
    assert {len(row.fingerprint) for row in actual} == {256}
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        != signatures[3]
        == signatures[None]
    )
    assert (
        signatures[8] == signatures[9]
        and signatures[10] != signatures[11]
        and (4, signatures[10]) in actual
    )


def test_empty_table(spark):
    assert fingerprints(frame(spark, [])).collect() == []


def test_job_shuffles_once_and_gives_duplicates_equal_fingerprints(spark, sampling):
    result_df = jobs.document_fingerprints(spark, get_sample_dir("sf0.001"))
    assert (
        sampling.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    signatures = dict(result_df.collect())
    documents = read_sample_rows("documents", "sf0.001")
    assert len({(row["text"], signatures[row["doc_id"]]) for row in documents}) == len(
        {row["text"] for row in documents}
    )
