"""Document quality scoring with gradient-boosted trees trained on document-level text statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.batches import rebatch_by_bytes
from verdigrid.llm.frames import text_or_empty, unpack_columns, pack_columns
from verdigrid.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    list_array,
    offsets_to_segment_ids,
)
from verdigrid.llm.kernels.boosted_trees import BoostedTrees
from verdigrid.llm.kernels.words import Words, flatten_to_bytes, hash_ranges

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_and_comma_share": b".,",
    "symbol_share": string.punctuation.replace(".", "").replace(",", "").encode(),
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    "log_bytes",
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "repeated_trigram_share",
    "log_lines",
    "log_words_per_line",
    "repeated_line_share",
    "closed_line_share",
)

_BATCH_BYTES = 1 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> BoostedTrees:
    """Train a model to predict ``label_column`` (1 for good quality) from the documents listed in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash, and only their features and
    labels are collected to the driver. Null ids and labels are ignored, and multiple labels for an id
    are averaged. With no training examples, the model scores every document 0.5.
    """
    labels_df = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("double").alias("label"),
    )
    labels_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg(F.avg((F.col("label") > 0).cast("double")).alias("label"))
    )
    sample_df = labels_df.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            vectors = list_array(
                compute_text_statistics(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * len(STATISTICS),
            )
            yield batch.select(["id", "label"]).append_column("statistics", vectors)

    examples_df = texts_df.join(F.broadcast(sample_df), "id").mapInArrow(
        extract_features, "id BIGINT, label DOUBLE, statistics ARRAY<DOUBLE>"
    )
    train_table = (
        examples_df.distinct()
        .orderBy(F.xxhash64("id", "statistics"), "id")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        train_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return BoostedTrees.fit(
        features, train_table["label"].to_numpy(), trees, depth, learning_rate
    )


def score_quality(
    documents: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the probability that each text is of good quality.

    Null text is treated as empty. The score depends only on the text, so duplicate rows score the same.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.predict(compute_text_statistics(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    return documents.withColumn("score", score(F.col(text_column).cast("string")))


def filter_by_quality(
    documents: DataFrame,
    model: BoostedTrees,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Duplicates are all kept or all dropped."""
    scored_df = score_quality(pack_columns(documents), model, f"row.{text_column}")
    return unpack_columns(scored_df.where(F.col("score") >= min_score))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix of finite features, with one row per text and one column per entry in ``STATISTICS``."""
    data, offsets = flatten_to_bytes(texts, b"\n")
    num_texts, sizes = len(texts), np.diff(offsets)
    byte_freqs = (
        np.bincount(
            offsets_to_segment_ids(offsets) * 256 + data, minlength=256 * num_texts
        ).reshape(num_texts, 256)
        / sizes[:, None]
    )
    stats = {
        name: byte_freqs[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    stats["byte_entropy"] = -(
        byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
    ).sum(axis=1)

    def mean_by_text(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, num_texts) / np.maximum(
            np.bincount(text_idx, minlength=num_texts), 1
        )

    def salt_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> pd.Index:
        return pd.Index(hashes + text_idx.astype(np.uint64) * GOLDEN_GAMMA)

    words = Words.of(texts)
    text_idx, word_counts = offsets_to_segment_ids(words.offsets), np.diff(
        words.offsets
    )
    stats["mean_word_bytes"] = mean_by_text(text_idx, words.lengths)
    stats["word_bytes_deviation"] = np.sqrt(
        mean_by_text(
            text_idx, (words.lengths - stats["mean_word_bytes"][text_idx]) ** 2
        )
    )
    stats["short_word_share"], stats["long_word_share"] = mean_by_text(
        text_idx, words.lengths <= 3
    ), mean_by_text(text_idx, words.lengths > 20)
    codes = salt_by_text(words.hashes, text_idx).factorize()[0]
    term_freqs = np.bincount(codes)[codes]
    max_term_freqs = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_freqs, text_idx, term_freqs)
    stats["repeated_word_share"] = mean_by_text(text_idx, 1 - 1 / term_freqs)
    stats["commonest_word_share"] = max_term_freqs / np.maximum(word_counts, 1)
    in_same_text = text_idx[:-2] == text_idx[2:]
    trigrams = (
        words.hashes[:-2] * GOLDEN_GAMMA + words.hashes[1:-1]
    ) * GOLDEN_GAMMA + words.hashes[2:]
    trigrams, text_idx = trigrams[in_same_text], text_idx[2:][in_same_text]
    stats["repeated_trigram_share"] = mean_by_text(
        text_idx, salt_by_text(trigrams, text_idx).duplicated()
    )

    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    line_ends = line_ends[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    text_idx = offsets_to_segment_ids(np.searchsorted(line_ends, offsets))
    line_counts = np.bincount(text_idx, minlength=num_texts)
    stats["repeated_line_share"] = mean_by_text(
        text_idx,
        salt_by_text(
            hash_ranges(data, line_ends - line_lengths, line_lengths), text_idx
        ).duplicated(),
    )
    stats["closed_line_share"] = mean_by_text(
        text_idx, np.isin(data[line_ends - 1], list(b'.!?"'))
    )
    stats["log_words_per_line"] = np.log1p(word_counts / np.maximum(line_counts, 1))
    stats |= {
        "log_bytes": np.log(sizes),
        "log_words": np.log1p(word_counts),
        "log_lines": np.log1p(line_counts),
    }
    return np.column_stack([stats[name] for name in STATISTICS])
