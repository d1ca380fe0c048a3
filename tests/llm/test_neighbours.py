"""Test graph-based approximate nearest neighbour search against exact inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame, get_sample_dir, read_sample_rows
from verdigrid.llm import jobs
from verdigrid.llm.neighbours import GraphIndex

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force_knn(rows, query_id, query, k=20):
    scored = [
        (-float(np.dot(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize("kind", ["sphere", "uneven lengths", "tight clusters"])
def test_recall(spark, kind):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2500, 48))
    if kind == "tight clusters":
        points[:1500] = points[rng.integers(0, 8, 1500)] + 0.01 * points[:1500]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (len(points), 1))
    vectors_df = frame(spark, enumerate(points), VECTORS_SCHEMA)
    index = GraphIndex.build(vectors_df)
    actual = index.search(
        vectors_df.where("vec_id % 20 = 0"), skip_own_id=False
    ).collect()
    expected = np.argsort(-points[::20] @ points.T)[:, :20]
    assert (
        sum(row.vec_id in expected[row.query_id // 20] for row in actual)
        >= 0.95 * expected.size
    )
    assert index.nodes.where("entry").count() < len(points) / 5


def test_reported_recall_matches_brute_force_for_low_quality_index(spark):
    points = np.random.default_rng(3).normal(size=(600, 32))
    vectors_df = frame(spark, enumerate(points), VECTORS_SCHEMA)
    index = GraphIndex.build(vectors_df, degree=3, beam=3)
    queries_df = vectors_df.where("vec_id < 50")
    expected = {
        (query_id, vec_id)
        for query_id in range(50)
        for vec_id, _ in brute_force_knn(
            enumerate(points), query_id, points[query_id], 5
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, k=5, beam=6).collect()
    }
    assert (
        index.recall(queries_df, k=5, beam=6)
        == pytest.approx(len(actual & expected) / len(expected))
        and actual != expected
    )


def test_edge_cases_and_ties_match_brute_force(spark, small_limits, tmp_path):
    # Small integer components produce many exact ties; a third of the rows share the same vector.
    vectors = [
        *np.random.default_rng(2).integers(1, 6, (80, 4)).astype(float).tolist(),
        *[[5.0, 4, 5, 4]] * 40,
    ]
    valid_rows = list(enumerate(vectors, -10))
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1, None, 1, 1],
        [1, float("nan"), 1, 1],
        [float("inf"), 1, 1, 1],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *enumerate(invalid_vectors, 500),
        (None, [9.0] * 4),
        (600, [1.0, 2]),
        (601, [3.0, 1]),
    ]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    GraphIndex.build(vectors_df, str(tmp_path / "index"), shard_size=40)
    actual = (
        GraphIndex(spark.read.parquet(str(tmp_path / "index")))
        .search(vectors_df)
        .collect()
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in valid_rows
        for rank, hit in enumerate(brute_force_knn(valid_rows, query_id, query), 1)
    ]
    assert sorted(map(tuple, actual)) == [
        *expected,
        (600, 1, 601, 5.0),
        (601, 1, 600, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    assert GraphIndex.build(vectors_df).search(vectors_df).collect() == []


def test_job_recall(spark):
    rows = [
        (row["vec_id"], np.array(row["embedding"]))
        for row in read_sample_rows("embeddings", "sf0.1")
    ]
    expected = {
        (query_id, vec_id): score
        for query_id, query in rows
        if query_id % 20 == 0
        for vec_id, score in brute_force_knn(rows, query_id, query)
    }
    result = jobs.nearest_neighbours(spark, get_sample_dir("sf0.1")).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in result}
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )
