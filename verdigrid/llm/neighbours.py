"""Approximate nearest neighbour search by inner product, using a robust-pruned proximity graph per shard."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.functions.sql import union_all
from verdigrid.llm.batches import iter_sorted_groups
from verdigrid.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from verdigrid.llm.kernels.proximity_graph import ProximityGraph
from verdigrid.llm.staging import stored, materialize_to_parquet

# Maximum number of queries searched against a graph in one batch.
QUERY_BLOCK = 4096

_NODE_SCHEMA = "shard INT, band INT, node LONG, ids ARRAY<LONG>, vector ARRAY<DOUBLE>, edges ARRAY<INT>, entry BOOLEAN"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A vector index with one row per graph node: a distinct ``vector`` in a ``shard``, its ``ids`` and its ``edges``.

    Graph search only finds large inner products if the vectors have similar norms, so each shard has one
    graph per ``band`` of norms; normalised vectors all fall into the same band.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component,
    are excluded from both indexing and querying. Vectors of different dimensions are never compared. Other
    columns are ignored, and an empty index returns no results.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_size: int = 16_384,
        degree: int = 32,
        beam: int = 64,
        relaxation: float = 1.2,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "GraphIndex":
        """Build the index in shards of about ``shard_size`` rows and write it to ``path`` or a scratch folder.

        Rows are hash-partitioned, so a large cluster of identical or similar vectors is spread across all shards.
        Reload a saved index with ``GraphIndex(spark.read.parquet(path))``.
        """
        valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
        num_shards = max(math.ceil(valid_vectors.count() / shard_size), 1)

        def build_graph(key: tuple, shard: pa.Table) -> pa.Table:
            points, node = np.unique(
                _list_column_to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            node, ids = np.unique(
                np.stack([node.ravel(), shard["id"].to_numpy()]), axis=1
            )
            graph = ProximityGraph.build(points, degree, beam, relaxation)
            node_indices = np.arange(len(points))
            return pa.table(
                {
                    "shard": pa.repeat(key[0], len(points)),
                    "band": pa.repeat(key[1], len(points)),
                    "node": node_indices,
                    "ids": list_array(ids, lengths_to_offsets(np.bincount(node))),
                    "vector": _matrix_to_list_array(points),
                    "edges": _matrix_to_list_array(graph.edges),
                    "entry": np.isin(node_indices, graph.entries),
                }
            )

        sharded = valid_vectors.selectExpr(
            "*",
            f"int(pmod(xxhash64(id, vector), {num_shards})) AS shard",
            "int(round(2 * log2(least(aggregate(vector, 0D, (norm, x) -> hypot(norm, x)), 1e308)))) AS band",
        )
        # Building a graph costs far more than the shard's byte size suggests, so give each shard its own task.
        nodes = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard", "band", "length")
            .applyInArrow(build_graph, _NODE_SCHEMA)
        )
        return cls(materialize_to_parquet(nodes, path) if path else stored(nodes))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int | None = 128,
        skip_own_id: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` hits for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product, and ties are broken by the smaller id. Each task loads
        its shard once and streams the queries in batches. An id shared by several rows is returned once,
        with its highest score.
        ``beam=None`` runs an exact brute-force search, which serves as the ground truth for :meth:`recall`.
        """
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        block_size = QUERY_BLOCK
        query_rows = _filter_valid_vectors(queries, id_column, vector_column).distinct()
        query_rows = query_rows.selectExpr(
            "*", f"explode(sequence(0, {num_shards - 1})) AS shard", "1 AS turn"
        )
        nodes = self.nodes.selectExpr("*", "size(vector) AS length", "0 AS turn")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, dimension_batches in iter_sorted_groups(batches, "length"):
                graphs = []
                for phase, phase_batches in iter_sorted_groups(
                    dimension_batches, "turn"
                ):
                    if phase == 0:
                        graphs = _load_band_graphs(pa.Table.from_batches(phase_batches))
                        continue
                    for block in (
                        chunk
                        for batch in phase_batches
                        for chunk in pa.table(batch).to_batches(block_size)
                    ):
                        yield from (
                            _search_graph(*graph, pa.table(block), k, beam, skip_own_id)
                            for graph in graphs
                        )

        sorted_rows = (
            union_all([nodes, query_rows])
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("length", "turn")
        )
        hits = sorted_rows.mapInArrow(
            search_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        distinct_hits = (
            hits.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return distinct_hits.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)

    def recall(self, queries: DataFrame, beam: int = 128, **options) -> float:
        """Return the fraction of exact neighbours of ``queries`` that :meth:`search` finds, or 1 if there are none."""
        approximate_hits = self.search(queries, beam=beam, **options).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        exact_hits = self.search(queries, beam=None, **options).join(
            approximate_hits, ["query_id", "vec_id"], "left"
        )
        return exact_hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_valid_vector = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return rows.where(f"id IS NOT NULL AND {is_valid_vector}").withColumn(
        "length", F.size("vector")
    )


def _load_band_graphs(shard: pa.Table) -> list[tuple[ProximityGraph, pa.ListArray]]:
    """Load the graph for each norm band, together with the vector ids of its nodes."""
    graphs = []
    for band in shard["band"].unique():
        nodes = shard.filter(pc.field("band") == band).sort_by("node")
        graph = ProximityGraph(
            _list_column_to_matrix(nodes["vector"]),
            _list_column_to_matrix(nodes["edges"]),
            np.flatnonzero(nodes["entry"]),
        )
        graphs.append((graph, nodes["ids"].combine_chunks()))
    return graphs


def _search_graph(
    graph: ProximityGraph,
    ids_by_node: pa.ListArray,
    query_block: pa.Table,
    k: int,
    beam: int | None,
    skip_own_id: bool,
) -> pa.RecordBatch:
    queries = _list_column_to_matrix(query_block["vector"])
    candidates = (
        graph.nearest(queries, max(beam, k + 1))
        if beam
        else graph.scan(queries, 2 * k + 1)
    )
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    node_idx = candidates[query_idx, candidate_idx]
    # Sum one component at a time so that identical vectors get identical scores in every shard.
    scores = np.zeros(len(node_idx))
    for query_components, point_components in zip(
        queries.T.copy(), graph.points.T.copy()
    ):
        scores += query_components[query_idx] * point_components[node_idx]

    # A node's ids are sorted, so only its first k + 1 can reach the top k.
    offsets = lengths_to_offsets(ids_by_node.value_lengths().to_numpy())
    counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
    ids = ids_by_node.flatten().to_numpy()[concat_ranges(offsets[node_idx], counts)]
    hit_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    query_ids = query_block["id"].to_numpy()
    if skip_own_id:
        is_other_id = ids != query_ids[query_idx[hit_idx]]
        ids = ids[is_other_id]
        hit_idx = hit_idx[is_other_id]
    query_idx = query_idx[hit_idx]
    scores = scores[hit_idx]
    top_k = np.lexsort((ids, -scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], ids[top_k], scores[top_k]], schema=_HIT_SCHEMA
    )


def _list_column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
