"""Writer and reader for a corpus stored as compact binary files of token ids.

Ids are replaced by their frequency rank in the corpus, so the most frequent take one byte, and the
ranks are encoded with Stream VByte. A token folder contains:

- ``ranks``: a Parquet table of ``rank``, ``id`` and ``count``.
- ``tokens``: the binary files, each named after the position of its first token. A file is a sequence of
  little-endian blocks. Each block has a header (``SVB1``, start position, document count, token count,
  data size), one record per document (id, token count, has-id flag), then control bytes and data bytes.
- ``blocks``: a Parquet index of each block's ``file``, ``offset``, ``length`` and ``start``. It is
  written last, so its presence marks the folder as complete.
"""

import os
import struct
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs
from verdigrid.llm.batches import rebatch_by_bytes, iter_sorted_groups
from verdigrid.llm.binary_files import BinaryFolder
from verdigrid.llm.frames import select_id_and_text
from verdigrid.llm.kernels import stream_vbyte
from verdigrid.llm.kernels.arrays import list_array, lengths_to_offsets
from verdigrid.llm.kernels.word_cache import WordCache
from verdigrid.llm.parcels import pack_columns, unpack_columns
from verdigrid.llm.staging import (
    compute_partition_count,
    stored,
    materialize_to_parquet,
)
from verdigrid.storage.scratch import create_scratch_folder

# Target amount of input text per file and per block.
FILE_TEXT_BYTES = 64 << 20
BLOCK_TEXT_BYTES = 4 << 20

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4s4Q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("has_id", "?")])
_STAGED_BLOCK_SCHEMA = "part INT, start BIGINT, size BIGINT, documents BINARY, ids BINARY, counts ARRAY<STRUCT<id BIGINT, n BIGINT>>"
_BLOCK_INDEX_SCHEMA = "file STRING, offset BIGINT, length BIGINT, start BIGINT"
_RANK_SCHEMA = "rank BIGINT, id BIGINT, count BIGINT"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write to a new ``folder`` in ascending id order.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces no token files.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast({"definition": file.read()})
    texts_df = select_id_and_text(documents, id_column, text_column)
    num_partitions = compute_partition_count(
        spark, texts_df.agg(F.sum(F.octet_length("text"))).first()[0], FILE_TEXT_BYTES
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    block_bytes = BLOCK_TEXT_BYTES
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    with create_scratch_folder(spark) as scratch:
        staged_df = sorted_df.mapInArrow(
            lambda batches: _tokenise(
                batches, tokenizer_broadcast.value, end_id, block_bytes
            ),
            _STAGED_BLOCK_SCHEMA,
        )
        staged_df = stored(staged_df, scratch)
        tokenizer_broadcast.unpersist()
        # The unpartitioned windows below are small: one row per token id and one row per file, respectively.
        counts_df = (
            staged_df.selectExpr("inline(counts)")
            .groupBy("id")
            .agg(*aliased_exprs(count="sum(n)"))
        )
        ranks_df = counts_df.selectExpr(
            "row_number() OVER (ORDER BY count DESC, id) - 1L AS rank", "id", "count"
        )
        ids_by_rank = _collect_ids_by_rank(
            materialize_to_parquet(ranks_df, f"{folder}/ranks")
        )
        sizes_df = staged_df.groupBy("part").agg(*aliased_exprs(size="sum(size)"))
        offsets_df = sizes_df.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS first"
        )
        blocks_df = staged_df.drop("counts").join(F.broadcast(offsets_df), "part")
        blocks_df = blocks_df.repartitionById(
            num_partitions, "part"
        ).sortWithinPartitions("first", "start")
        files = BinaryFolder.at(spark, f"{folder}/tokens")
        materialize_to_parquet(
            blocks_df.mapInArrow(
                lambda batches: _write(batches, files, ids_by_rank), _BLOCK_INDEX_SCHEMA
            ),
            f"{folder}/blocks",
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    convert: Callable[[np.ndarray], Any] | None = None,
    result_schema: str = "ids ARRAY<BIGINT>",
) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    Transferring every id to the JVM costs more than decoding it. To avoid that, pass ``convert`` to reduce
    each document's uint32 ids to one value inside the task, and declare its column in ``result_schema``.
    """
    ids_by_rank = _collect_ids_by_rank(
        spark.read.schema(_RANK_SCHEMA).parquet(f"{folder}/ranks")
    )
    blocks_df = spark.read.schema(_BLOCK_INDEX_SCHEMA).parquet(f"{folder}/blocks")
    files = BinaryFolder.at(spark, f"{folder}/tokens")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start, doc_table, ranks = _read_block(
                files.view(block["file"], block["offset"], block["length"])
            )
            ids, offsets = ids_by_rank[ranks], lengths_to_offsets(doc_table["tokens"])
            if convert:
                values = pa.array(
                    [convert(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])]
                )
            else:
                values = list_array(ids.astype(np.int64), offsets)
            doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
            column_names = ["doc_id", "start", "n_tokens", result_schema.split()[0]]
            yield pa.record_batch(
                [doc_ids, start + offsets[:-1], np.diff(offsets), values], column_names
            )

    num_partitions = compute_partition_count(
        spark, blocks_df.count(), FILE_TEXT_BYTES // BLOCK_TEXT_BYTES
    )
    return (
        blocks_df.repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            decode_partition,
            f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {result_schema}",
        )
    )


def _collect_ids_by_rank(ranks_df: DataFrame) -> np.ndarray:
    """Collect token ids to the driver in rank order. The result is bounded by the vocabulary size."""
    return (
        ranks_df.select("rank", "id")
        .toArrow()
        .sort_by("rank")["id"]
        .to_numpy()
        .astype("<u4")
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch],
    tokenizer_state: dict,
    end_id: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of raw token ids, each with its token offset within the partition and its per-id counts."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # A worker deserializes a broadcast once, so all of its tasks reuse the tokenizer and word cache stored there.
    if "cache" not in tokenizer_state:
        tokenizer_state["cache"] = WordCache(tokenizer_state["definition"])
    cache, start = tokenizer_state["cache"], 0
    for batch in rebatch_by_bytes(batches, "text", block_bytes):
        ids, lengths = cache.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        doc_table = np.empty(len(batch), _DOCUMENT_DTYPE)
        doc_table["doc_id"], doc_table["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        doc_table["tokens"], counts = lengths + 1, np.bincount(ids)
        unique_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": [start],
                "size": [len(ids)],
                "documents": [doc_table.tobytes()],
                "ids": [pack_columns(ids)],
                "counts": list_array(
                    pa.StructArray.from_arrays(
                        [unique_ids, counts[unique_ids]], ["id", "n"]
                    ),
                    [0, len(unique_ids)],
                ),
            }
        )
        start += len(ids)


def _write(
    batches: Iterator[pa.RecordBatch], files: BinaryFolder, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for file_start, staged_batches in iter_sorted_groups(batches, "first"):
        file_name = f"{file_start:020d}.svb"
        index_rows = []
        with files.create(file_name) as stream:
            for block in (row for batch in staged_batches for row in batch.to_pylist()):
                control, data = stream_vbyte.encode(
                    ranks_by_id[unpack_columns(block["ids"])[0]]
                )
                start, offset = file_start + block["start"], stream.tell()
                num_documents = len(block["documents"]) // _DOCUMENT_DTYPE.itemsize
                stream.write(
                    struct.pack(
                        _HEADER_FORMAT,
                        _MAGIC,
                        start,
                        num_documents,
                        block["size"],
                        len(data),
                    )
                )
                stream.writelines([block["documents"], control, data])
                index_rows.append(
                    {
                        "file": file_name,
                        "offset": offset,
                        "length": stream.tell() - offset,
                        "start": start,
                    }
                )
        yield pa.RecordBatch.from_pylist(index_rows)


def _read_block(block: pa.Buffer) -> tuple[int, np.ndarray, np.ndarray]:
    """Decode a block into the position of its first token, its document table and its token ranks."""
    magic, start, num_documents, num_tokens, data_size = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    section_offsets = np.cumsum(
        [
            struct.calcsize(_HEADER_FORMAT),
            num_documents * _DOCUMENT_DTYPE.itemsize,
            stream_vbyte.control_size(num_tokens),
        ]
    )
    if magic != _MAGIC or len(block) != section_offsets[-1] + data_size:
        raise ValueError("A block of tokens is damaged")
    _, doc_table, control, data = np.split(
        np.frombuffer(block, np.uint8), section_offsets
    )
    return (
        start,
        doc_table.view(_DOCUMENT_DTYPE),
        stream_vbyte.decode(control, data, num_tokens),
    )
