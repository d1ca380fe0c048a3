"""Clusters near-duplicate texts using bottom-k MinHash sketches, verifying every edge on the full shingle sets.

1. Hash all shingles with one function; a text's sketch is its ``k`` smallest hashes. Identical sets are deduplicated.
2. Build an inverted index on sketch values to find overlapping texts. Prefix filtering indexes each text
   under only its rarest values, enough to share a list with every text that could pass the estimate.
3. Form candidate groups from texts whose union sketch gives a high enough similarity estimate.
4. Verify the candidates within each group by exact Jaccard similarity.

Steps 3 and 4 only need connectivity, so they produce spanning forests rather than all pairs.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.arrow import to_numpy_views
from verdigrid.functions.sql import clamp, aliased_exprs
from verdigrid.llm.batches import rebatch_by_bytes, iter_sorted_groups
from verdigrid.llm.components import components
from verdigrid.llm.frames import (
    select_id_and_text,
    skew_join,
    text_or_empty,
    unpack_columns,
    pack_columns,
)
from verdigrid.llm.kernels.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from verdigrid.llm.kernels.words import Words
from verdigrid.llm.staging import observed, stored
from verdigrid.operators.components import compute_component_roots
from verdigrid.storage.scratch import MaterializedFrame, create_scratch_folder

# Groups are compared in blocks of about BLOCK_TEXTS texts, or fewer if the block reaches BLOCK_VALUES values.
BLOCK_TEXTS = 128
BLOCK_VALUES = 1 << 17
# Small blocks keep within-block comparison cheap. For cross-block comparison they are merged to reduce shuffle volume.
_JOINED_BLOCKS = 4

_PAIR_BATCH_SIZE = 1024
_VALUE_BATCH_SIZE = 4096
_PIVOT_NODE_EXPR = "max_by(node, struct(typical, node))"
_UNLINKED_TO_PIVOT_FILTER = "blocks > 1 AND root != pivot"
_VALUE_STATS_SCHEMA = (
    "group BIGINT, value BIGINT, text_count BIGINT, text_min BIGINT, size_min BIGINT"
)
_SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, sketch ARRAY<BIGINT>"


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    sketch_size: int = 128,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``,
    ignoring ASCII case. There are no false positives. The sketch estimate misses a pair exactly at the
    threshold with probability at most ``miss_rate``, and misses more similar pairs far less often.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles.
    They never match, nor do rows with a null id; both are kept. Rows that share an id are treated as one
    document, which can match through any of its texts. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_id_and_text(documents, id_column, text_column)
    sketch_matcher = _SketchMatcher(
        sketch_size, _compute_min_agreement(sketch_size, threshold, miss_rate)
    )
    jaccard_matcher = _JaccardMatcher(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, shingle_words, sketch_size),
            _SKETCH_SCHEMA,
        )
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    with create_scratch_folder(documents.sparkSession) as folder:
        agg_exprs = aliased_exprs(
            node="min(doc_id)", copies="count(*)", sketch="first(sketch)"
        )
        distinct_sets = stored(valid_sketches.groupBy("digest").agg(*agg_exprs), folder)
        prefix_index = _build_prefix_index(distinct_sets, sketch_matcher, folder)
        grouped_sketches = _group_inverted_lists(prefix_index).join(
            distinct_sets.selectExpr(
                "node", "sketch AS payload", "size(sketch) AS size"
            ),
            "node",
        )
        candidate_groups = _build_candidate_groups(
            grouped_sketches, sketch_matcher, folder
        )

        candidates = candidate_groups.join(
            prefix_index.groupBy("node").agg(*aliased_exprs(typical="max(typical)")),
            "node",
        )
        candidates = candidates.join(
            texts.selectExpr("doc_id AS node", "text AS payload"), "node"
        ).distinct()
        # The size is only used to balance blocks, so an approximate word count is enough.
        candidates = candidates.selectExpr("*", "octet_length(payload) div 6 AS size")
        verified_edges = _find_verified_edges(
            candidates, _group_inverted_lists(prefix_index), jaccard_matcher, folder
        )

        representatives = distinct_sets.where("copies > 1").select(
            "digest", "node", "copies"
        )
        exact_duplicates = skew_join(
            valid_sketches.select("doc_id", "digest"),
            representatives,
            ["digest"],
            "copies",
            F.col("doc_id"),
        )
        clusters = components(
            verified_edges.union(exact_duplicates.select("doc_id", "node"))
        )

    labelled = sketches.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, unchanged and deduplicated by id and text."""
    duplicate_ids = (
        near_duplicate_classes(documents, id_column=id_column, **options)
        .where("NOT kept")
        .select("doc_id")
    )
    content_hash = F.xxhash64(text_or_empty(options.get("text_column", "text")))
    packed_rows = pack_columns(
        documents, doc_id=F.col(id_column).cast("long"), content=content_hash
    )
    return unpack_columns(
        packed_rows.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
            ["doc_id", "content"]
        )
    )


def _compute_min_agreement(size: int, threshold: float, miss_rate: float) -> int:
    """Return the most shared values that can be required in a union sketch without exceeding ``miss_rate``."""
    p = Fraction(str(threshold))
    binomial_cdf = accumulate(
        math.comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        for shared in range(size)
    )
    return max(sum(probability <= miss_rate for probability in binomial_cdf), 1)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", 1 << 20):
        sets = Words.of(batch["text"]).shingle_sets(shingle_words)
        counts = np.array([len(values) for values in sets])
        sketches = list_array(
            np.concatenate([values[:size] for values in sets]),
            lengths_to_offsets(np.minimum(counts, size)),
        )
        digests = [hashlib.sha256(values).digest()[:16] for values in sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": counts,
                "digest": digests,
                "sketch": sketches,
            }
        )


@dataclass(frozen=True)
class _SketchMatcher:
    """Matches two sketches if they share at least ``agreement`` of the ``size`` smallest values of their union."""

    size: int
    agreement: int

    def sets(self, payload: pa.Array) -> list[np.ndarray]:
        return to_numpy_views(payload)

    def allows(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return overlap * self.size >= self.agreement * np.minimum(
            size_a + size_b - overlap, self.size
        )

    def confirms(
        self, sets: list[np.ndarray], a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        padding = np.iinfo(np.int64).max
        padded_sketches = np.full((len(sets), self.size), padding)
        for row, values in zip(padded_sketches, sets):
            row[: len(values)] = values
        union = np.sort(np.hstack([padded_sketches[a], padded_sketches[b]]))
        is_duplicate = np.pad(union[:, 1:] == union[:, :-1], ((0, 0), (1, 0)))
        is_sampled = (np.cumsum(~is_duplicate, axis=1) <= self.size) & (
            union != padding
        )
        return (is_sampled & is_duplicate).sum(axis=1) * self.size >= self.agreement * (
            is_sampled & ~is_duplicate
        ).sum(axis=1)


@dataclass(frozen=True)
class _JaccardMatcher:
    """Matches two texts if the Jaccard similarity of their full shingle sets is at least ``threshold``."""

    threshold: Fraction
    shingle_words: int

    def sets(self, payload: pa.Array) -> list[np.ndarray]:
        return Words.of(payload).shingle_sets(self.shingle_words)

    def allows(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= numerator * (size_a + size_b - overlap)

    def confirms(
        self, sets: list[np.ndarray], a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        return np.ones(len(a), bool)


_Matcher = _SketchMatcher | _JaccardMatcher


def _build_prefix_index(
    distinct_sets: DataFrame, matcher: _SketchMatcher, folder: str
) -> DataFrame:
    """Build an inverted index (``value``, ``node``) in which any two sketches that can match share a list.

    Matching sketches share a known minimum number of values, so their rarest shared value cannot be among
    either's most frequent ones; this keeps boilerplate out of the index. ``typical`` increases with the
    overall frequency of a sketch's values, so it is highest near the centre of a large cluster.
    """
    postings = distinct_sets.selectExpr(
        "node",
        "hash(digest) AS variant",
        "size(sketch) AS size",
        "explode(sketch) AS value",
    )
    list_lengths = stored(
        postings.groupBy("value")
        .agg(*aliased_exprs(length="count(*)"))
        .where("length > 1"),
        folder,
    )
    shared_postings = skew_join(
        postings, list_lengths, ["value"], "length", F.col("node")
    )
    ranked = shared_postings.groupBy("node", "variant", "size").agg(
        *aliased_exprs(
            values="sort_array(collect_list(struct(length, value))).value",
            bits="sum(floor(log2(length)))",
        )
    )
    prefix_length = f"greatest(size(values) - int(ceil(size * {matcher.agreement} / {matcher.size})) + 1, 0)"
    prefix_index = ranked.selectExpr(
        "node",
        "bits / size AS typical",
        f"explode(slice(values, 1, {prefix_length})) AS value",
    )
    return stored(prefix_index, folder)


def _group_inverted_lists(prefix_index: DataFrame) -> DataFrame:
    """Assign each ``node`` to its groups, merging inverted lists with the same pivot node into one ``group``."""
    list_stats = (
        prefix_index.groupBy("value")
        .agg(*aliased_exprs(group=_PIVOT_NODE_EXPR, length="count(*)"))
        .where("length > 1")
    )
    members = skew_join(
        prefix_index, list_stats, ["value"], "length", F.col("node")
    ).select("group", "node", "typical")
    # The downstream join with the sketches can reuse this partitioning.
    return members.repartition("node").distinct()


def _build_candidate_groups(
    members: DataFrame, rule: _SketchMatcher, folder: str
) -> DataFrame:
    """Regroup nodes as (``group``, ``node``) so that any two nodes with matching sketches share a group."""
    compared = _compare_within_blocks(members, rule, folder)
    component_groups = components(
        compared.frame.selectExpr("node AS a", "root AS b")
    ).selectExpr("root AS group", "node")
    if not compared.facts["apart"]:
        return component_groups
    # Nodes not connected to the pivot haven't been compared with other blocks, so also add them to the pivot's group.
    unlinked_nodes = (
        compared.frame.where(_UNLINKED_TO_PIVOT_FILTER)
        .selectExpr("pivot", "explode(array(node, pivot)) AS node")
        .distinct()
    )
    pivot_groups = (
        unlinked_nodes.groupBy("pivot")
        .count()
        .join(component_groups.withColumnRenamed("node", "pivot"), "pivot", "left")
    )
    extra_members = skew_join(
        unlinked_nodes, stored(pivot_groups, folder), ["pivot"], "count", F.col("node")
    )
    return component_groups.union(
        extra_members.selectExpr("coalesce(group, pivot)", "node")
    )


def _find_verified_edges(
    members: DataFrame, inverted_lists: DataFrame, rule: _JaccardMatcher, folder: str
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of exact similarity within each group.

    Comparing with the pivot resolves a large cluster's near duplicates in linear time, and pruning members
    that cannot match is also linear. Nodes that remain unlinked are compared within their ``inverted_lists``
    rather than their whole group: for a chain of revisions, the group is large but each list is short.
    """
    compared = _compare_within_blocks(members, rule, folder)
    edges = compared.frame.selectExpr("node AS a", "root AS b")
    if not compared.facts["apart"]:
        return edges
    pruned = observed(
        _prune_unmatchable_members(compared.frame.where("blocks > 1"), rule),
        folder,
        apart=f"count_if({_UNLINKED_TO_PIVOT_FILTER})",
    )
    if not pruned.facts["apart"]:
        return edges
    deduplicated = pruned.frame.where("node != pivot OR block = 0")
    list_members = deduplicated.join(
        inverted_lists.selectExpr("node", "group AS list").distinct(), "node"
    )
    return edges.union(
        _links_across_blocks(
            list_members.withColumn("group", F.xxhash64("group", "list")), rule
        )
    )


def _compare_within_blocks(
    members: DataFrame, rule: _Matcher, folder: str
) -> MaterializedFrame:
    """Split each ``group`` into ``blocks`` and assign a common ``root`` to rows that ``rule`` connects within a block.

    ``members`` has a ``node``, its ``typical`` score, and a ``payload`` of about ``size`` values. A group's
    highest-scoring node is its ``pivot`` and is replicated to every block. The observed metric 'apart' counts
    the rows in multi-block groups that are not connected to the pivot.
    """
    weight = clamp("size", BLOCK_VALUES // BLOCK_TEXTS, BLOCK_VALUES)
    members = stored(
        members.selectExpr(
            "group", "node", "typical", "payload", f"{weight} AS weight"
        ),
        folder,
    )
    group_stats = members.groupBy("group").agg(
        *aliased_exprs(
            blocks=f"ceil(sum(weight) / {BLOCK_VALUES})", pivot=_PIVOT_NODE_EXPR
        )
    )
    block_ids_expr = (
        "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    assigned = skew_join(members, group_stats, ["group"], "blocks", F.col("node"))
    assigned = assigned.selectExpr(
        "*", "node AS root", f"explode({block_ids_expr}) AS block"
    ).withColumn("partner", F.col("block"))
    linked = _link_tiles(assigned, rule).withColumn(
        "payload", F.expr("if(blocks > 1, payload, NULL)")
    )
    return observed(
        linked.drop("partner", "tile"),
        folder,
        apart=f"count_if({_UNLINKED_TO_PIVOT_FILTER})",
    )


def _prune_unmatchable_members(members: DataFrame, rule: _JaccardMatcher) -> DataFrame:
    """Drop members that cannot reach the threshold because too many of their values are unique within the group."""
    members = members.withColumn("text", F.xxhash64("node", "payload"))

    def count_texts_per_value(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Texts in a large cluster share most values, so pre-aggregating here leaves few rows to shuffle.
        for batch in rebatch_by_bytes(batches, "payload", 2 << 20):
            sets = rule.sets(batch["payload"])
            sizes = np.array([len(values) for values in sets])
            postings = pa.table(
                {"group": batch["group"], "text": batch["text"], "size": sizes}
            )
            postings = postings.take(
                offsets_to_segment_ids(lengths_to_offsets(sizes))
            ).append_column("value", pa.array(np.concatenate(sets)))
            grouped = postings.group_by(["group", "value"], use_threads=False)
            yield from grouped.aggregate(
                [("text", "count"), ("text", "min"), ("size", "min")]
            ).to_batches()

    value_stats = (
        members.select("group", "text", "payload")
        .mapInArrow(count_texts_per_value, _VALUE_STATS_SCHEMA)
        .groupBy("group", "value")
    )
    value_stats = value_stats.agg(
        *aliased_exprs(
            texts="sum(text_count)", text="min(text_min)", size="min(size_min)"
        )
    )
    unique_value_counts = (
        value_stats.where("texts = 1").groupBy("group", "text", "size").count()
    )
    numerator, denominator = rule.threshold.as_integer_ratio()
    return members.join(
        unique_value_counts.where(
            f"(size - count) * {denominator} < {numerator}L * size"
        ),
        ["group", "text"],
        "left_anti",
    )


def _links_across_blocks(members: DataFrame, rule: _JaccardMatcher) -> DataFrame:
    """Compare blocks of rows not linked to the pivot (``open``) with each other and with the rest (``settled``)."""
    block_count_exprs = {
        name: f"ceil(sum(if(root {operator} pivot, weight, 0)) / {BLOCK_VALUES * _JOINED_BLOCKS})"
        for name, operator in (("open", "!="), ("settled", "="))
    }
    group_stats = members.groupBy("group").agg(
        *aliased_exprs(
            **block_count_exprs, texts="count(*)", divided="min(root) < max(root)"
        )
    )
    tiled = skew_join(
        members, group_stats.where("divided"), ["group"], "texts", F.col("node")
    ).selectExpr(
        *("group", "pivot", "root AS node", "root", "payload"),
        "if(root = pivot, open + pmod(text, settled), pmod(text, open)) AS block",
        "explode(sequence(0, if(root = pivot, open, open + settled) - 1)) AS partner",
    )
    return (
        _link_tiles(tiled, rule).where("node != root").select("node", "root").distinct()
    )


def _link_tiles(rows: DataFrame, rule: _Matcher) -> DataFrame:
    """Compare each ``block`` with its ``partner``; connected rows get one ``root``, the pivot or else the smallest."""
    rows = rows.withColumn(
        "tile",
        F.expr("xxhash64(group, least(block, partner), greatest(block, partner))"),
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, tile_batches in iter_sorted_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            buffer.append(
                tile.set_column(
                    tile.schema.get_field_index("root"),
                    "root",
                    pa.array(_compute_component_roots(tile, rule)),
                )
            )
            if (buffered_bytes := buffered_bytes + tile.nbytes) > 4 << 20:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, rows.schema.toNullable())
    )


def _compute_component_roots(tile: pa.RecordBatch, rule: _Matcher) -> np.ndarray:
    sets = rule.sets(tile["payload"])
    sizes = np.array([len(values) for values in sets])
    overlaps = _count_pairwise_overlaps(sets)
    should_compare = tile["block"].to_numpy()[:, None] == tile["partner"].to_numpy()
    a, b = np.nonzero(
        np.triu(should_compare & rule.allows(overlaps, sizes[:, None], sizes), 1)
    )
    by_overlap_desc = np.argsort(-overlaps[a, b], kind="stable")
    a, b = a[by_overlap_desc], b[by_overlap_desc]
    roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    while (is_disconnected := labels[a] != labels[b]).any():
        (batch_a, a), (batch_b, b) = np.split(
            a[is_disconnected], [_PAIR_BATCH_SIZE]
        ), np.split(b[is_disconnected], [_PAIR_BATCH_SIZE])
        is_match = rule.confirms(sets, batch_a, batch_b)
        labels = compute_component_roots(
            len(roots), labels[batch_a[is_match]], labels[batch_b[is_match]]
        )[labels]
    pivot = tile["pivot"][0].as_py()
    return np.where(
        np.isin(labels, labels[tile["root"].to_numpy() == pivot]), pivot, roots[labels]
    )


def _count_pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Count the values shared by each pair of different sets, multiplying the incidence matrix by its transpose."""
    codes = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(codes) > 1
    is_shared_entry = is_shared[codes]
    row = offsets_to_segment_ids(lengths_to_offsets([len(values) for values in sets]))[
        is_shared_entry
    ]
    column = np.cumsum(is_shared)[codes[is_shared_entry]] - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _VALUE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sets), min(_VALUE_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_batch = (column >= start) & (column < start + _VALUE_BATCH_SIZE)
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
