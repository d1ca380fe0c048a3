"""Distributed connected components in which each task only processes the edges of its own partition.

Nodes are hash-partitioned. In each iteration a partition receives the edges incident to its nodes, merges
them with union-find, and points nodes at the smallest reachable node. This is the partition-aware
star operation of Kim, Han and Park 2022 ("UniCon"): the nodes of a large component point at the smallest
node in their own partition, so the component's root has at most one edge per partition.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.staging import observed, compute_partition_count
from verdigrid.operators.components import compute_component_roots

SHARE_LINKS = 500_000

_EDGE_CHECKSUM = {
    "digest": "sum(if(parent IS NULL, 0, cast(xxhash64(node, parent) AS DECIMAL(28))))"
}


def components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``root``, the smallest reachable node. Ignores self-loops."""
    parent_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    state = observed(parent_edges, **_EDGE_CHECKSUM)
    num_partitions = compute_partition_count(
        edges.sparkSession, state.rows, SHARE_LINKS
    )
    partition_columns = {
        f"{endpoint}_share": F.expr(
            f"int(pmod(xxhash64({endpoint}), {num_partitions}))"
        )
        for endpoint in ("node", "parent")
    }
    for iteration in count():
        assigned_edges = (
            state.frame.where("parent IS NOT NULL")
            .select("node", "parent")
            .withColumns(partition_columns)
        )
        # Route the first iteration by the larger endpoint only, to thin out a high-degree node's edges before grouping them.
        target_partitions = (
            F.array_distinct(F.array(*partition_columns))
            if iteration
            else F.array("node_share")
        )
        grouped = (
            assigned_edges.withColumn("share", F.explode(target_partitions))
            .repartitionById(num_partitions, "share")
            .groupBy("share")
        )
        contracted = grouped.applyInArrow(
            _make_star_contraction_task(both_ends=iteration > 0),
            "node BIGINT, parent BIGINT, root BIGINT",
        )
        previous_state = state
        state = observed(contracted, **_EDGE_CHECKSUM)
        if not state.rows or iteration and state.facts == previous_state.facts:
            return state.frame.where("root IS NOT NULL").select("node", "root")


def _make_star_contraction_task(both_ends: bool):
    def contract_partition(key: tuple, edges: pa.Table) -> pa.Table:
        node_ids, endpoints = np.unique(
            np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()]),
            return_inverse=True,
        )
        child, parent = endpoints.reshape(2, -1)
        partition = np.empty(len(node_ids), np.int64)
        partition[child], partition[parent] = (
            edges["node_share"].to_numpy(),
            edges["parent_share"].to_numpy(),
        )
        is_local = partition == key[0].as_py()
        index = np.arange(len(node_ids))

        root = compute_component_roots(len(node_ids), child, parent)
        _, group_min, group = np.unique(
            root * (partition.max() + 1) + partition,
            return_index=True,
            return_inverse=True,
        )
        new_parent = np.where(group_min[group] == index, root, group_min[group])
        omit_edge = new_parent == index
        if both_ends:
            # A remote parent's partition has more information about the child's component, so it emits the edge.
            omit_edge[child[~is_local[parent]]] = True
        return pa.table(
            {
                "node": node_ids,
                "parent": pa.array(node_ids[new_parent], mask=omit_edge),
                "root": pa.array(node_ids[root], mask=~is_local),
            }
        )

    return contract_partition
