"""A directed proximity graph for approximate nearest neighbour search over one shard, built and queried in batches.

Implements Vamana with robust pruning (Subramanya et al. 2019) and prefix-doubling inserts (Manohar et al. 2024).
"""

from dataclasses import dataclass

import numpy as np

from verdigrid.llm.kernels.arrays import lengths_to_offsets, offsets_to_segment_ids

_NO_NODE = -1
_NUM_ENTRY_POINTS = 32
_SEARCH_BATCH = 256
_PRUNE_BATCH = 128
_CACHED_ROWS = 32


@dataclass(frozen=True)
class ProximityGraph:
    """A graph where ``edges[i]`` holds the out-neighbours of point ``i``, padded with -1. Searches start at ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> "ProximityGraph":
        """Build a graph for maximum inner product search. ``vectors`` must be distinct and non-zero."""
        # An extra coordinate maps all vectors onto the unit sphere, where a larger inner product is a smaller distance.
        scaled = vectors / np.abs(vectors).max()
        norms = np.linalg.norm(scaled, axis=1)
        augmented = (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(norms.max() ** 2 - norms**2, 0))]
            )
            / norms.max()
        )

        # The vectors with the largest norms are the most frequent top results, so include them as entry points.
        top_by_norm = np.argsort(-norms, kind="stable")[: _NUM_ENTRY_POINTS // 2]
        remaining = np.random.default_rng(0).permutation(
            np.setdiff1d(np.arange(len(vectors)), top_by_norm)
        )
        order = np.concatenate([top_by_norm, remaining])
        # Reserve extra slots for reverse edges so that nodes only need to be re-pruned occasionally.
        edges = np.full((len(vectors), degree + degree // 2), _NO_NODE, np.int32)
        num_inserted = 1
        while num_inserted < len(order):
            batch = order[
                num_inserted : num_inserted + min(-(-num_inserted // 4), _SEARCH_BATCH)
            ]
            graph = cls(augmented, edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
            graph._prune(batch, graph.search(augmented[batch], beam)[1], degree, alpha)
            graph._link_back(batch, degree, alpha)
            num_inserted += len(batch)
        return cls(
            vectors, edges, _extend_entry_points(edges, order[:_NUM_ENTRY_POINTS])
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search and return each query's top ``beam`` points and expanded nodes, padded with -1."""
        active = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, _NO_NODE] = seen[:, self.entries] = True
        best = np.full((len(queries), beam), _NO_NODE)
        scores = np.full((len(queries), beam), -np.inf)
        frontier_scores, expanded = scores.copy(), []
        candidates = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        products = queries @ self.points[self.entries].T
        while len(active):
            merged = np.hstack([scores[active], products])
            top = (
                np.arange(len(active))[:, None],
                np.argpartition(merged, -beam, axis=1)[:, -beam:],
            )
            best[active] = np.hstack([best[active], candidates])[top]
            scores[active], frontier_scores[active] = (
                merged[top],
                np.hstack([frontier_scores[active], products])[top],
            )

            slot = frontier_scores[active].argmax(axis=1)
            has_frontier = frontier_scores[active, slot] > -np.inf
            active = active[has_frontier]
            slot = slot[has_frontier]
            frontier_scores[active, slot] = -np.inf
            expanded.append(np.full(len(queries), _NO_NODE))
            expanded[-1][active] = best[active, slot]
            candidates = self.edges[best[active, slot]]
            already_seen = seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            candidates = -np.sort(np.where(already_seen, -_NO_NODE, -candidates))
            products = self._products(queries[active], candidates)
        return best, np.column_stack(expanded)

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Run :meth:`search` in batches and return the top ``beam`` points for each query."""
        starts = range(0, len(queries), _SEARCH_BATCH)
        return np.vstack(
            [
                self.search(queries[start : start + _SEARCH_BATCH], beam)[0]
                for start in starts
            ]
        )

    def scan(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` points for each query by brute force, without using the graph."""
        k, starts = min(k, len(self.points)), range(0, len(queries), _SEARCH_BATCH)
        products = (
            queries[start : start + _SEARCH_BATCH] @ self.points.T for start in starts
        )
        return np.vstack(
            [np.argpartition(block, -k)[:, -k:].copy() for block in products]
        )

    def _products(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each query's inner products with its right-padded row of candidates. Padding scores -inf."""
        products = np.empty(candidates.shape)
        counts = (candidates != _NO_NODE).sum(axis=1)
        # Batch rows of similar length, keeping batches small enough for their points to fit in the CPU cache.
        order = np.argsort(counts)
        for start in range(0, len(order), _CACHED_ROWS):
            rows = order[start : start + _CACHED_ROWS]
            points = self.points.take(candidates[rows, : counts[rows[-1]]], axis=0)
            products[rows, : points.shape[1]] = np.matmul(
                points, queries[rows, :, None]
            )[..., 0]
        return np.where(candidates == _NO_NODE, -np.inf, products)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Set each node's neighbours to its nearest non-occluded candidates (robust pruning).

        A candidate is occluded if it is closer to an already selected neighbour than to the node. Once all
        candidates are occluded, the rule is relaxed to exclude only those that are ``alpha`` times closer.
        """
        for start in range(0, len(nodes), _PRUNE_BATCH):
            batch = nodes[start : start + _PRUNE_BATCH]
            candidate_ids = candidates[start : start + _PRUNE_BATCH]
            vectors = self.points[candidate_ids]
            row = np.arange(len(batch))
            # On the unit sphere, 1 - inner product equals half the squared distance.
            distance = np.where(
                candidate_ids == _NO_NODE,
                np.inf,
                1 - np.matmul(vectors, self.points[batch, :, None])[..., 0],
            )
            pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
            dist_to_selected = np.full(candidate_ids.shape, np.inf)
            self.edges[batch] = _NO_NODE
            for slot in range(min(degree, candidate_ids.shape[1])):
                relaxed_cost = np.where(
                    distance < alpha**2 * dist_to_selected, distance + 4, np.inf
                )
                cost = np.where(distance < dist_to_selected, distance, relaxed_cost)
                selected = cost.argmin(axis=1)
                self.edges[batch, slot] = np.where(
                    cost[row, selected] < np.inf, candidate_ids[row, selected], _NO_NODE
                )
                distance[row, selected] = np.inf
                np.minimum(
                    dist_to_selected, pairwise_dist[row, selected], out=dist_to_selected
                )

    def _link_back(self, batch: np.ndarray, degree: int, alpha: float) -> None:
        """Add the reverse of every new edge, and prune the nodes whose adjacency lists overflow."""
        source, slot = np.nonzero(self.edges[batch] != _NO_NODE)
        target = self.edges[batch[source], slot]
        order = np.argsort(target, kind="stable")
        targets, counts = np.unique(target, return_counts=True)
        row = offsets_to_segment_ids(lengths_to_offsets(counts))
        source = batch[source[order]]
        position = np.arange(len(row)) - lengths_to_offsets(counts)[row]
        for start in range(0, counts.max(initial=0), degree):
            in_chunk = (position >= start) & (position < start + degree)
            incoming = np.full((len(targets), degree), _NO_NODE)
            incoming[row[in_chunk], position[in_chunk] - start] = source[in_chunk]
            nodes = targets[counts > start]
            candidates = np.sort(
                np.hstack([self.edges[nodes], incoming[counts > start]])
            )[:, ::-1]
            capacity = self.edges.shape[1]
            self.edges[nodes], overflows = (
                candidates[:, :capacity],
                candidates[:, capacity] != _NO_NODE,
            )
            self._prune(nodes[overflows], candidates[overflows], degree, alpha)


def _extend_entry_points(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return ``entries`` extended with additional entry points until every node is reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entries
    visited[_NO_NODE] = True
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = edges[frontier]
            frontier = np.unique(neighbours[~visited[neighbours]])
        if visited.all():
            return entries
        frontier = np.array([visited.argmin()])
        entries = np.append(entries, frontier)
