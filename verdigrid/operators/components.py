"""Connected components for graphs of any size.

Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor 2020, "In-database
connected component analysis"), which needs a logarithmic number of iterations regardless of path
length. Once few enough edges remain, each graph is solved locally in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdigrid.functions.arrow import derive_schema
from verdigrid.functions.sql import aliased_exprs
from verdigrid.operators.skew import lookup_join
from verdigrid.storage.scratch import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
    scratch_table,
)

TASK_EDGES = 1_000_000


def compute_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``num_nodes`` - 1 and edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        src, dst = roots[src], roots[dst]
    return roots


def connected_components(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map every ``node`` of the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Each distinct value of ``keys`` is treated as a separate graph.
    """
    edges = materialize_with_stats(edges_df)
    if edges.rows <= TASK_EDGES:
        return _solve_components_locally(edges.frame, keys)
    labelled_df = checkpoint(
        _contract_components(edges, keys, 0).withColumnRenamed("root", "label")
    )
    roots_df = labelled_df.groupBy(*keys, "label").agg(*aliased_exprs(root="min(node)"))
    return lookup_join(labelled_df, roots_df, [*keys, "label"], ["node"]).drop("label")


def _contract_components(
    edges: MaterializedFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    """Like :func:`connected_components`, but ``root`` is an arbitrary node of the component."""
    if edges.rows <= TASK_EDGES:
        return _solve_components_locally(edges.frame, keys)
    min_hash_expr = f"least(struct(xxhash64(a, {iteration}) AS rank, a AS node), struct(xxhash64(b, {iteration}) AS rank, b AS node))"
    endpoints_df = edges.frame.selectExpr(
        *keys, "explode(array(a, b)) AS node", f"{min_hash_expr} AS choice"
    )
    representatives = materialize_with_stats(
        endpoints_df.groupBy(*keys, "node").agg(
            *aliased_exprs(hub="min_by(choice.node, choice.rank)")
        )
    )

    contracted_df = edges.frame
    for endpoint_col, other_col in ("ab", "ba"):
        contracted_df = lookup_join(
            contracted_df.withColumnRenamed(endpoint_col, "node"),
            representatives,
            [*keys, "node"],
            [other_col],
        )
        contracted_df = contracted_df.selectExpr(
            *keys, other_col, f"hub AS {endpoint_col}"
        ).distinct()
    remaining_df = (
        contracted_df.where("a != b")
        .selectExpr(*keys, "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    roots_df = _contract_components(
        materialize_with_stats(remaining_df, keep=scratch_table), keys, iteration + 1
    ).withColumnRenamed("node", "hub")
    joined_df = lookup_join(
        representatives.frame, roots_df, [*keys, "hub"], ["node"], "left"
    )
    return joined_df.selectExpr(*keys, "node", "coalesce(root, hub) AS root")


def _solve_components_locally(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def label_components(edge_table: pa.Table) -> pa.Table:
        nodes, endpoint_idx = np.unique(
            np.stack([edge_table["a"].to_numpy(), edge_table["b"].to_numpy()]),
            return_inverse=True,
        )
        roots = nodes[compute_component_roots(len(nodes), *endpoint_idx.reshape(2, -1))]
        key_table = edge_table.select(keys).take(np.zeros(len(nodes), np.intp))
        return key_table.append_column("node", pa.array(nodes)).append_column(
            "root", pa.array(roots)
        )

    return edges_df.groupBy(*keys).applyInArrow(
        label_components, derive_schema(edges_df, keys, "node BIGINT, root BIGINT")
    )
