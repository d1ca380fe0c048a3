"""Test source mixing by weighted fair queueing against targets computed by iterative water-filling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    uses_python_udf,
    get_sample_dir,
    read_sample_rows,
    words_of,
)
from verdigrid.llm import jobs
from verdigrid.llm.mixing import build_cyclic_weights, mix_sources


def compute_expected_targets(sizes, budget):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            return shares | capped
        capped |= newly_capped


def check_usage(usage, rows):
    sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes, sizes.total())
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.repeats * row.size and 0 <= row.repeats <= 3
        sampled_sizes[row.source] += row.taken
        max_doc_sizes |= {row.source: row.size}
    assert abs(sampled_sizes.total() - sizes.total()) <= max(max_doc_sizes.values()) / 2
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_edge_cases_respect_epoch_caps_and_ordering(spark, small_limits):
    # "B" hits its epoch cap immediately, and redistributing its unused budget makes "c" hit the cap too.
    counts = {"B": 3, "a": 300, "b": 60, "c": 62, "é": 70, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 11), source) for n, source in enumerate(sources)
    ]
    rows += [
        rows[10],
        rows[10],
        (None, "no id", "a"),
        (900, None, "a"),
        (901, " ", "🙂"),
        (902, "", "🙂"),
    ]
    documents = frame(spark, rows)
    weights = build_cyclic_weights(documents, (5, 2, 1))
    mix = mix_sources(documents, weights)
    check_usage(usage := mix.usage.collect(), rows)

    mixed = sorted(mix.documents.collect(), key=lambda row: row.position)
    assert preserves_conflicting_columns(mixed) and not uses_python_udf(mix.documents)
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in usage for _ in range(row.repeats)
    )
    assert all(
        b.position - a.position == len(words_of(a.text))
        for a, b in zip(mixed, mixed[1:])
    )
    prefix_word_counts = Counter(
        row.source for row in mixed[:150] for _ in words_of(row.text)
    )
    assert prefix_word_counts["c"] / prefix_word_counts["a"] == pytest.approx(
        5 / 2, rel=0.15
    )
    assert Counter(
        mix_sources(frame(spark, rows[::-1], partitions=5), weights).usage.collect()
    ) == Counter(usage)


def test_oversized_budget_and_zero_or_missing_weights(spark):
    documents = frame(
        spark,
        [
            (1, "a b", "x"),
            (2, "c " * 100_000, "x"),
            (3, "d", "zero"),
            (4, "e", "unlisted"),
        ],
    )
    weights = spark.createDataFrame(
        [("x", 0.25), ("zero", 0.0), ("absent", 9.0)], "source STRING, weight DOUBLE"
    )
    usage = mix_sources(documents, weights, budget=10**9, max_epochs=2).usage.select(
        "doc_id", "repeats", "target"
    )
    assert sorted(map(tuple, usage.collect())) == [
        (1, 2, 200_004),
        (2, 2, 200_004),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_document_order_matches_sequential_fair_queue(spark):
    weights = {"a": 4.0, "b": 2.0, "c": 1.0}
    documents = frame(
        spark,
        [
            (n, generate_text(n, 3 + n % 17), "abbbbbcccccccccc"[n % 16])
            for n in range(160)
        ],
    )
    shuffled = documents.orderBy(
        F.xxhash64(F.lit(0), "doc_id", "source", "text")
    ).collect()
    queues = {
        name: [row for row in shuffled if row.source == name] * 3 for name in weights
    }
    served = Counter()
    expected = []
    budget = sum(len(words_of(row.text)) for row in shuffled)
    while True:
        head_sizes = {
            name: len(words_of(queue[0].text))
            for name, queue in queues.items()
            if queue
        }
        name = min(
            head_sizes,
            key=lambda name: (served[name] + head_sizes[name]) / weights[name],
        )
        if served.total() + head_sizes[name] / 2 > budget:
            break
        expected.append((served.total(), queues[name].pop(0).doc_id))
        served[name] += head_sizes[name]
    mix = mix_sources(
        documents,
        spark.createDataFrame(list(weights.items()), "source STRING, weight DOUBLE"),
    )
    assert (
        sorted(mix.documents.select("position", "doc_id").collect()) == expected
        and not queues["a"]
    )


def test_empty_table(spark):
    mix = mix_sources(
        frame(spark, []), build_cyclic_weights(frame(spark, []), (5, 2, 1))
    )
    assert mix.usage.collect() == mix.documents.collect() == []


def test_job_meets_source_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    check_usage(jobs.source_mix(spark, get_sample_dir()).collect(), rows)
