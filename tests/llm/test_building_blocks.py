"""Test the utilities shared by the corpus operators."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import words_of
from verdigrid.llm.batches import rebatch_by_bytes
from verdigrid.llm.components import components
from verdigrid.llm.frames import skew_join, with_prefix_sums
from verdigrid.llm.kernels.arrays import factorize_rows
from verdigrid.llm.kernels.words import Words
from verdigrid.llm.parcels import Route, pack_columns, unpack_columns
from verdigrid.operators.components import compute_component_roots

INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@given(st.lists(INT64_LISTS | INT64_LISTS.map(sorted), min_size=1, max_size=3))
def test_packing_round_trip(columns):
    assert [
        column.tolist()
        for column in unpack_columns(
            pack_columns(*(np.array(values, np.int64) for values in columns))
        )
    ] == columns


@given(
    st.lists(
        st.tuples(
            st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)
        )
    )
)
def test_payloads_are_packed_independently_per_target(entries):
    targets, values = np.array(entries, np.int64).reshape(-1, 2).T
    messages = Route.to(5).send(7, targets, values).to_pylist()
    assert sorted(message["address"] for message in messages) == sorted(set(targets))
    for message in messages:
        mask = targets == message["address"]
        assert message["payload"] == pack_columns(
            targets[mask], np.full(mask.sum(), 7), values[mask]
        )


@given(st.lists(st.none() | st.text("aAÄb \n\x0b\x00 ", max_size=60), min_size=1))
def test_words_and_hashes_map_one_to_one(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.lists(st.none() | st.text(max_size=30))), st.integers(1, 200))
def test_rebatching_preserves_rows_and_respects_byte_limit(batches, byte_limit):
    chunks = rebatch_by_bytes(
        [pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches],
        "text",
        byte_limit,
    )
    chunks = [chunk["text"].to_pylist() for chunk in chunks]
    assert sum(chunks, []) == sum(batches, [])
    assert all(
        chunk and sum(len((text or "").encode()) for text in chunk[:-1]) < byte_limit
        for chunk in chunks
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**30, 2**38, 2**63 - 1])] * 3), min_size=1
    )
)
def test_factorize_rows_handles_large_integers(rows):
    unique_indices, codes = factorize_rows(*np.array(rows).T)
    assert [rows[i] for i in unique_indices] == sorted(set(rows)) and [
        rows[i] for i in unique_indices[codes]
    ] == rows


def test_connected_components_of_path_star_and_random_graphs(spark, small_limits):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    roots = compute_component_roots(400, *np.array(edges).T)
    expected = sorted(
        {(node, roots[node]) for a, b in edges if a != b for node in (a, b)}
    )
    assert (
        sorted(
            map(
                tuple,
                components(
                    spark.createDataFrame(edges, "a BIGINT, b BIGINT")
                ).collect(),
            )
        )
        == expected
    )


def test_prefix_sums_and_skew_join_across_partitions(spark, spread, small_limits):
    df = spark.range(200).selectExpr(
        "id", "id % 7 AS amount", "if(id < 120, 0, id % 9) AS key"
    )
    summed_df = with_prefix_sums(df, [F.desc("id")], before=F.col("amount"))
    lookup_df = spark.range(8).selectExpr("id AS key", "100 - id AS uses")
    actual = (
        skew_join(summed_df, lookup_df, ["key"], "uses", F.col("id"))
        .select("id", "before", "uses")
        .collect()
    )
    ids = range(199, -1, -1)
    expected = zip(
        ids,
        accumulate((n % 7 for n in ids), initial=0),
        (100 - (n >= 120) * (n % 9) for n in ids),
    )
    assert set(map(tuple, actual)) == {row for row in expected if row[2] > 92}


def test_hot_key_is_spread_across_partitions_in_shuffle_join(spark, spread):
    df = spark.range(800).selectExpr("id", "id div 790 AS key")
    lookup_df = spark.range(2_000_000)
    joined_df = skew_join(
        df,
        lookup_df.selectExpr("id AS key", "-id AS uses"),
        ["key"],
        "uses",
        F.col("id"),
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200
