"""Exact substring deduplication across documents, using run-length compressed indexes.

A *window* is a substring of the minimum match length. The corpus is too large for a single index, so
each window is first routed to the shard that may hold its earliest occurrence:

1. Every window gets an *anchor*: the hash of its minimizer, a substring selected by content.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. The earliest document containing an anchor is its *owner*. Anchors found in only one document are dropped.
3. The text segments around shared anchors are shuffled to their owner's shard. The owners' segments are
   indexed, the rest are streamed through the index, and full-length matches are marked.
4. A window that shares only its anchor with the owner may still occur in a third document. These
   windows go through further passes, anchored by their full content, until all are resolved.

Hashes are used only for routing; every removal is verified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.llm.batches import rebatch_by_bytes, iter_sorted_groups
from verdigrid.llm.frames import (
    MAX_ID,
    id_sort_key,
    text_or_empty,
    unpack_columns,
    pack_columns,
)
from verdigrid.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from verdigrid.llm.kernels.run_index import RunLengthIndex
from verdigrid.llm.kernels.words import flatten_to_bytes, octets
from verdigrid.llm.parcels import MESSAGE_SCHEMA, Route, unpack_messages
from verdigrid.llm.staging import observed, compute_partition_count

# Long texts are split into overlapping chunks, which are hash-partitioned into slabs that fit in a task's memory.
PIECE_BYTES = 1 << 17
SLAB_BYTES = 4 << 20
# Hot anchors are salted to limit skew. Each salt (the "lane" column) gets about this many duplicates and its own index.
LANE_COPIES = 1024

_SHARDS_PER_SLAB = 4
_BATCH_BYTES = 1 << 18
_ROUTED_CHUNK_SCHEMA = "doc BIGINT, content BIGINT, start BIGINT, data BINARY, shard BIGINT, lane BIGINT, owned BOOLEAN"
_MATCH_RESULT_SCHEMA = "doc BIGINT, content BIGINT, start BIGINT, data BINARY, stop BIGINT, repeated BOOLEAN"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns all rows with two columns added or replaced: ``spans``, the maximal removed ranges as
    (``start``, ``stop``) byte offsets into the UTF-8 text, and ``kept``, the remaining bytes. ``kept`` is
    binary because a span may end inside a multi-byte character. Matches are found against the original
    input and never cross document boundaries. Null text is treated as empty, null ids sort last, and
    rows with the same id are not deduplicated against each other. Texts may be of any length, and
    empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    text_bytes = text_or_empty(text_column).cast("binary")
    packed_df = pack_columns(
        documents,
        doc=id_sort_key(id_column),
        content=F.xxhash64(text_bytes),
        data=text_bytes,
    )
    spans_df = _merge_ranges(_find_repeated_ranges(packed_df.drop("row"), min_bytes))
    joined_df = packed_df.drop("data").join(spans_df, ["doc", "content"], "left")
    joined_df = joined_df.select(
        "row",
        F.coalesce("spans", F.array()).alias("spans"),
        text_or_empty(f"row.{text_column}").cast("binary").alias("data"),
    )
    kept_segments = F.zip_with(
        F.array_prepend("spans.stop", F.lit(0)),
        F.array_append("spans.start", F.length("data")),
        lambda start, stop: F.substring("data", start + 1, stop - start).cast("string"),
    )
    return unpack_columns(
        joined_df,
        spans=F.col("spans"),
        kept=F.array_join(kept_segments, "").cast("binary"),
    )


def _find_repeated_ranges(texts_df: DataFrame, window_bytes: int) -> DataFrame:
    """Return the (``start``, ``stop``) ranges of each text that occur in earlier documents. Ranges may overlap."""
    chunks_df = texts_df.where(f"length(data) >= {window_bytes}").selectExpr(
        "*",
        f"explode(sequence(0L, length(data) - {window_bytes}, {PIECE_BYTES})) AS start",
    )
    chunks_df = chunks_df.selectExpr(
        "doc",
        "content",
        "start",
        f"substring(data, start + 1, {PIECE_BYTES + window_bytes - 1}) AS data",
    )
    pending_bytes = texts_df.agg(F.sum(F.length("data"))).first()[0]
    matches_df = None
    for iteration in count():
        # Later passes anchor on the full window, which yields many more anchors per byte, so use smaller slabs.
        anchor_bytes, slab_bytes = (
            (window_bytes, SLAB_BYTES // 4)
            if iteration
            else (max(window_bytes // 2 - 1, 8), SLAB_BYTES)
        )
        route = Route.to(
            compute_partition_count(texts_df.sparkSession, pending_bytes, slab_bytes)
        )
        result = observed(
            _MatchingPass(
                window_bytes, anchor_bytes, iteration, route, LANE_COPIES
            ).run(chunks_df),
            size="sum(length(data))",
        )
        repeated_df = result.frame.where("repeated").select(
            "doc", "content", "start", "stop"
        )
        matches_df = (
            repeated_df if matches_df is None else matches_df.union(repeated_df)
        )
        if not (pending_bytes := result.facts["size"]):
            return matches_df
        chunks_df = result.frame.where("NOT repeated").select(
            "doc", "content", "start", "data"
        )


def _merge_ranges(matches_df: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("doc", "content").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts_df = matches_df.withColumn(
        "opens",
        F.when(F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")),
    )
    spans_df = span_starts_df.select(
        "doc", "content", F.max("opens").over(window_spec).alias("start"), "stop"
    )
    spans_df = spans_df.groupBy("doc", "content", "start").agg(
        F.max("stop").alias("stop")
    )
    return spans_df.groupBy("doc", "content").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


@dataclass(frozen=True)
class _MatchingPass:
    """A single routing and matching pass over chunks (``doc``, ``content``, ``start``, ``data``)."""

    window: int
    anchor: int
    seed: int
    route: Route
    lane_copies: int

    def run(self, chunks_df: DataFrame) -> DataFrame:
        """Return matched ranges flagged as ``repeated``, plus unresolved ranges with their ``data``."""
        slab_id = F.pmod(
            F.xxhash64("doc", "content", "start"), F.lit(self.route.receivers)
        )
        slabs = chunks_df.withColumn("slab", slab_id).groupBy("slab")
        anchor_stats_df = self.route.deliver(
            slabs.applyInArrow(
                lambda key, table: self._sight(key[0].as_py(), table), MESSAGE_SCHEMA
            )
        )
        shared_anchors_df = self.route.deliver(
            anchor_stats_df.groupBy("address").applyInArrow(
                lambda table: self._own(table), MESSAGE_SCHEMA
            )
        )
        segments_df = slabs.cogroup(shared_anchors_df.groupBy("address")).applyInArrow(
            lambda left, right: self._cut(left, right), _ROUTED_CHUNK_SCHEMA
        )
        salted_df = segments_df.withColumn(
            "lane", F.expr("explode(sequence(if(owned, 0, lane), lane))")
        )
        # Assign shards and their salts round-robin; hash partitioning would put several on the same task.
        num_partitions = int(
            chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = salted_df.repartitionById(
            num_partitions, F.expr(f"int((shard + lane) % {num_partitions})")
        )
        sorted_df = partitioned_df.withColumn(
            "index", F.xxhash64("shard", "lane")
        ).sortWithinPartitions("index", F.desc("owned"))
        return sorted_df.mapInArrow(
            lambda batches: self._match(batches), _MATCH_RESULT_SCHEMA
        )

    def _anchors(self, chunks: pa.Table) -> list[np.ndarray]:
        """Find runs of windows with the same anchor, as arrays of chunk index, start, exclusive stop and anchor."""
        results, row_offset = [], 0
        for batch in rebatch_by_bytes(
            chunks.select(["data"]).to_batches(), "data", _BATCH_BYTES // 4
        ):
            data, offsets = flatten_to_bytes(batch["data"])
            byte_ngrams = octets(data)
            num_windows = len(data) - self.window + 1
            # Pack each candidate's position into the low bits of its hash, so the sliding minimum also gives the argmin.
            minimizers = byte_ngrams * GOLDEN_GAMMA >> 32 << 32 | np.arange(
                len(byte_ngrams), dtype=np.uint64
            )
            covered = 1
            num_candidates = self.window - self.anchor + 1
            while step := min(covered, num_candidates - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            is_run_start = np.append(
                True, minimizers[1:num_windows] != minimizers[: num_windows - 1]
            )
            is_run_start[offsets[:-1]] = True
            start = np.flatnonzero(is_run_start)
            chunk_idx = offsets_to_segment_ids(np.searchsorted(start, offsets))
            limit = offsets[chunk_idx + 1] - self.window + 1
            stop = np.minimum(np.append(start[1:], num_windows), limit)
            in_bounds = start < limit
            chunk_idx = chunk_idx[in_bounds]
            start = start[in_bounds]
            stop = stop[in_bounds]

            positions = (minimizers[start] & 0xFFFFFFFF).astype(np.int64)
            keys = np.uint64(self.seed)
            for offset in [*range(0, self.anchor - 8, 8), self.anchor - 8]:
                keys = mix64(keys + byte_ngrams[positions + offset])
            # In periodic text, each window selects the same anchor at a different position, so merge those runs.
            run_starts = find_run_starts(chunk_idx, keys)
            run_ends = np.append(run_starts[1:], len(keys)) - 1
            base = offsets[chunk_idx[run_starts]]
            results.append(
                (
                    chunk_idx[run_starts] + row_offset,
                    start[run_starts] - base,
                    stop[run_ends] - base,
                    keys[run_starts].view(np.int64),
                )
            )
            row_offset += len(batch)
        return [np.concatenate(column) for column in zip(*results)]

    def _sight(self, slab_id: int, chunks: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a slab with its earliest document and its occurrence count in later ones."""
        chunk_idx, _, _, keys = self._anchors(chunks)
        doc_ids = chunks["doc"].to_numpy()[chunk_idx]
        codes, keys = pd.factorize(keys)
        min_doc_ids = _min_by_group(codes, doc_ids, len(keys))
        later_counts = np.bincount(
            codes[doc_ids > min_doc_ids[codes]], minlength=len(keys)
        )
        return self.route.send(
            slab_id, keys % self.route.receivers, keys, min_doc_ids, later_counts
        )

    def _own(self, anchor_stats: pa.Table) -> pa.Table:
        """Send each shared anchor's owner, shard and salt count to every slab that contains the anchor."""
        slab_ids, keys, doc_ids, later_counts = unpack_messages(anchor_stats)
        codes, unique_keys = pd.factorize(keys)
        owner = _min_by_group(codes, doc_ids, len(unique_keys))[codes]
        num_copies = np.bincount(codes, later_counts + (doc_ids > owner))[codes]
        owner_slab = _min_by_group(
            codes, np.where(doc_ids == owner, slab_ids, MAX_ID), len(unique_keys)
        )[codes]
        slab_ids, keys, owner, owner_slab, num_copies = (
            column[num_copies > 0]
            for column in (slab_ids, keys, owner, owner_slab, num_copies)
        )
        # Round up to a power of four so a passage's anchors get the same salt count and it stays in one segment.
        num_salts = 4 ** np.ceil(
            np.log2(np.ceil(num_copies / self.lane_copies)) / 2
        ).astype(np.int64)
        shard = owner_slab * _SHARDS_PER_SLAB + _hash_to_buckets(
            owner, _SHARDS_PER_SLAB
        )
        return self.route.send(
            anchor_stats["address"][0].as_py(), slab_ids, keys, owner, shard, num_salts
        )

    def _cut(self, chunks: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract segments of consecutive windows routed to the same index. For owners, ``lane`` is the highest salt."""
        chunk_idx, start, stop, keys = self._anchors(chunks)
        _, shared_keys, *routing_columns = (
            unpack_messages(shared_anchors)
            if len(shared_anchors)
            else np.empty((5, 0), np.int64)
        )
        match_idx = pd.Index(shared_keys).get_indexer(keys)
        chunk_idx, start, stop = (
            column[match_idx >= 0] for column in (chunk_idx, start, stop)
        )
        owner, shard, num_salts = (
            column[match_idx[match_idx >= 0]] for column in routing_columns
        )
        doc_ids = chunks["doc"].to_numpy()[chunk_idx]
        is_owner = doc_ids == owner
        salt = np.where(is_owner, num_salts - 1, _hash_to_buckets(doc_ids, num_salts))

        run_starts = find_run_starts(
            chunk_idx,
            shard,
            salt,
            is_owner,
            start - lengths_to_offsets(stop - start)[:-1],
        )
        segment_stops = (
            stop[np.append(run_starts, len(chunk_idx))[1:] - 1] + self.window - 1
        )
        columns = _slice_chunks(
            pa.concat_batches(chunks.to_batches()),
            chunk_idx[run_starts],
            start[run_starts],
            segment_stops,
        )
        return pa.table(
            {
                **columns,
                "shard": shard[run_starts],
                "lane": salt[run_starts],
                "owned": is_owner[run_starts],
            }
        )

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index each group's owner segments, which sort first, and probe the index with the remaining segments."""
        for _, segments in iter_sorted_groups(batches, "index"):
            owner_segments, index = [], None
            for batch in rebatch_by_bytes(segments, "data", 4 * _BATCH_BYTES):
                num_owned = batch["owned"].true_count
                if num_owned:
                    owner_segments.append(batch["data"][:num_owned].unique())
                if num_owned < len(batch):
                    # The 0xFF separator never occurs in UTF-8, so matches can't cross segment boundaries.
                    index = index or RunLengthIndex(
                        flatten_to_bytes(pa.concat_arrays(owner_segments), b"\xff")[0],
                        self.window,
                    )
                    yield self._findings(index, batch.slice(num_owned))

    def _findings(
        self, index: RunLengthIndex, segments: pa.RecordBatch
    ) -> pa.RecordBatch:
        encoded = segments["data"].dictionary_encode()
        data, offsets = flatten_to_bytes(encoded.dictionary)
        window_counts = np.diff(offsets) - self.window + 1
        window_starts = concat_ranges(offsets[:-1], window_counts)
        segment_idx = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        is_repeated = (
            index.matching_statistics(data, offsets)[window_starts] == self.window
        )
        run_starts = find_run_starts(segment_idx, is_repeated)
        start = window_starts[run_starts] - offsets[segment_idx[run_starts]]
        stop = start + np.diff(run_starts, append=len(window_starts)) + self.window - 1

        run_offsets = np.searchsorted(segment_idx[run_starts], np.arange(len(offsets)))
        codes = encoded.indices.to_numpy()
        run_idx = concat_ranges(run_offsets[codes], np.diff(run_offsets)[codes])
        row_idx = offsets_to_segment_ids(
            lengths_to_offsets(np.diff(run_offsets)[codes])
        )
        start = start[run_idx]
        stop = stop[run_idx]
        is_repeated = is_repeated[run_starts][run_idx]
        columns = _slice_chunks(
            segments, row_idx, start, np.where(is_repeated, start, stop)
        )
        return pa.record_batch(
            {
                **columns,
                "stop": columns["start"] + stop - start,
                "repeated": is_repeated,
            }
        )


def _slice_chunks(
    chunks: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> dict:
    """Slice bytes ``start`` to ``stop`` from the chunks at ``row_idx`` and return the new chunks' columns."""
    data, offsets = flatten_to_bytes(chunks["data"])
    return {
        "doc": chunks["doc"].take(row_idx),
        "content": chunks["content"].take(row_idx),
        "start": chunks["start"].to_numpy()[row_idx] + start,
        "data": binary_array(
            data[concat_ranges(offsets[row_idx] + start, stop - start)],
            lengths_to_offsets(stop - start),
        ),
    }


def _min_by_group(codes: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    min_values = np.full(num_groups, MAX_ID)
    np.minimum.at(min_values, codes, values)
    return min_values


def _hash_to_buckets(doc_ids: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).view(np.int64) % num_buckets
