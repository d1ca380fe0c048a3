"""A positional inverted index for exact phrase and ordered proximity search over a corpus.

The corpus is indexed in segments of a few megabytes, so every posting list fits in a task, however frequent its
term is. A phrase is searched only in segments that contain its rarest term. Within a segment, that term's posting
list is intersected with the others, each shifted by its offset in the phrase, from shortest to longest.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, union_all
from verdigrid.llm.batches import rebatch_by_bytes, iter_sorted_groups
from verdigrid.llm.frames import select_id_and_text
from verdigrid.llm.kernels.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from verdigrid.llm.kernels.postings import Postings, build_postings
from verdigrid.llm.kernels.spelled_words import SpelledWords, build_normalization_table
from verdigrid.llm.kernels.words import flatten_to_bytes
from verdigrid.llm.staging import observed, stored, materialize_to_parquet
from verdigrid.operators.skew import lookup_join

SEGMENT_BYTES = 8 << 20

# Composite key that uniquely identifies an indexed row, even if its id is null or duplicated.
ROW_KEY = ("segment", "row")

_NORMALISATION_TABLE = build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_POSTINGS_SCHEMA = (
    "segment BIGINT, term STRING, count INT, gaps ARRAY<INT>, doc_ids ARRAY<BIGINT>"
)
_MATCH_SCHEMA = (
    "phrase STRING, doc_id BIGINT, start BIGINT, stop BIGINT, segment BIGINT, row INT"
)


def split_index_words(text: Column) -> Column:
    """Tokenise a text into words the same way the index does. A null text yields no words."""

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        words = SpelledWords.of(texts, _NORMALISATION_TABLE)
        return list_array(words.strings(), words.offsets)

    return split(text.cast("string"))


def remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from a text, each running from word ``start`` to the end of the word before ``stop``.

    Word positions follow :func:`split_index_words`. A null text is treated as empty, and null spans remove nothing.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, (data, text_offsets) = SpelledWords.of(
            texts, _NORMALISATION_TABLE
        ), flatten_to_bytes(texts)
        flat_spans = pc.list_flatten(spans)
        row = pc.list_parent_indices(spans).to_numpy()
        start, stop = (
            words.offsets[row] + flat_spans.field(field_name).to_numpy()
            for field_name in ("start", "stop")
        )
        lengths = words.starts[stop - 1] + words.lengths[stop - 1] - words.starts[start]
        keep_mask = np.ones(len(data), bool)
        # The word buffer has one extra byte after each text, so subtract the row index to get offsets into data.
        keep_mask[concat_ranges(words.starts[start] - row, lengths)] = False
        return binary_array(
            data[keep_mask], lengths_to_offsets(keep_mask)[text_offsets]
        ).view(pa.string())

    return cut(text.cast("string"), spans)


@dataclass(frozen=True)
class PhraseIndex:
    """A postings table with one row per ``segment`` and ``term``: its ``count`` and delta-encoded positions (``gaps``).

    The empty term marks the end of each document, so its gaps are document lengths; its row also holds the ``doc_ids``.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "PhraseIndex":
        """Build the index without a shuffle and write it to a new ``path`` or a scratch folder.

        Every row is a document, including duplicates and rows with a null id. A null text has no words, and a text
        is never split across segments. Other columns are ignored, and empty input gives an empty index.
        Reload a saved index with ``PhraseIndex(spark.read.parquet(path))``.
        """
        segment_bytes = SEGMENT_BYTES

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_index, batch in enumerate(
                rebatch_by_bytes(batches, "text", segment_bytes)
            ):
                yield from _build_segment_postings(
                    TaskContext.get().partitionId() << 32 | batch_index, batch
                )

        postings = select_id_and_text(documents, id_column, text_column).mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        )
        return cls(materialize_to_parquet(postings, path) if path else stored(postings))

    def documents(self) -> DataFrame:
        """Return the ``ROW_KEY`` columns, ``doc_id`` and ``n_words`` for every indexed row."""
        doc_entries = self.postings.where("term = ''")
        doc_entries = doc_entries.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, gaps)) AS (row, entry)"
        )
        return doc_entries.selectExpr(
            *ROW_KEY, "entry.doc_ids AS doc_id", "bigint(entry.gaps) AS n_words"
        )

    def search(
        self, phrases: DataFrame, slack: int = 0, phrase_column: str = "phrase"
    ) -> DataFrame:
        """Return all matches: the normalised ``phrase``, ``doc_id``, word range [``start``, ``stop``) and ``ROW_KEY``.

        A match is a minimal span of a document that contains the phrase's words in order, with at most ``slack``
        other words among them. Matches may overlap. Phrases are normalised to space-separated words and
        deduplicated; those that are null or have no words match nothing.
        """
        if not 0 <= slack < 2**30:
            raise ValueError("slack must be at least 0 and below 2 ** 30")
        normalised_phrases = phrases.select(
            F.array_join(split_index_words(F.col(phrase_column)), " ").alias("phrase")
        )
        distinct_phrases = stored(normalised_phrases.distinct()).where("phrase != ''")
        phrase_terms = distinct_phrases.selectExpr(
            "phrase", "explode(array_distinct(split(phrase, ' '))) AS term"
        )
        required_terms = observed(
            phrase_terms.selectExpr("explode(array(term, '')) AS term").distinct()
        )
        posting_lists = lookup_join(
            self.postings, required_terms, ["term"], ["segment"], "left_semi"
        )

        segment_term_counts = stored(posting_lists.select("segment", "term", "count"))
        frequencies = observed(
            segment_term_counts.groupBy("term").agg(
                *aliased_exprs(frequency="sum(count)")
            )
        )
        terms_with_frequency = lookup_join(
            phrase_terms, frequencies, ["term"], ["phrase"], "left"
        )
        rarest_terms = observed(
            terms_with_frequency.groupBy("phrase").agg(
                *aliased_exprs(term="min_by(term, coalesce(frequency, 0))")
            )
        )
        segment_queries = lookup_join(
            segment_term_counts, rarest_terms, ["term"], ["segment"]
        ).select("segment", "phrase")

        # Sort postings before queries so a task holds one segment's posting lists in memory and streams its queries.
        combined = union_all(
            [
                posting_lists.withColumn("turn", F.lit(0)),
                segment_queries.withColumn("turn", F.lit(1)),
            ]
        )
        sorted_rows = combined.repartition("segment").sortWithinPartitions(
            "segment", "turn"
        )
        return stored(
            sorted_rows.mapInArrow(
                lambda batches: _search_segments(batches, slack), _MATCH_SCHEMA
            )
        )


def _build_segment_postings(
    segment: int, documents: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = SpelledWords.of(documents["text"], _NORMALISATION_TABLE)
    single_list_offsets = [0, len(documents)]
    doc_ids, (terms, gaps) = list_array(
        documents["doc_id"], single_list_offsets
    ), build_postings(words.strings())
    sentinel_row = (
        pa.array([""]),
        list_array(np.diff(words.offsets).astype(np.int32), single_list_offsets),
        doc_ids,
    )
    for term, term_gaps, ids in (
        sentinel_row,
        (terms, gaps, pa.nulls(len(terms), doc_ids.type)),
    ):
        columns = {
            "term": term,
            "count": term_gaps.value_lengths(),
            "gaps": term_gaps,
            "doc_ids": ids,
        }
        yield pa.record_batch({"segment": np.full(len(term), segment), **columns})


def _search_segments(
    batches: Iterator[pa.RecordBatch], slack: int
) -> Iterator[pa.RecordBatch]:
    for segment, segment_batches in iter_sorted_groups(batches, "segment"):
        phases = iter_sorted_groups(segment_batches, "turn")
        posting_lists = pa.concat_batches(list(next(phases)[1]))
        postings = Postings.of(posting_lists["term"], posting_lists["gaps"])
        sentinel_idx = pc.index(posting_lists["term"], "").as_py()
        doc_ids = posting_lists["doc_ids"][sentinel_idx].values
        doc_offsets = lengths_to_offsets(
            posting_lists["gaps"][sentinel_idx].values.to_numpy()
        )
        for phrases in (
            batch["phrase"] for _, query_batches in phases for batch in query_batches
        ):
            for phrase_idx, start, stop in postings.matches(
                pc.split_pattern(phrases, " "), slack
            ):
                row = np.searchsorted(doc_offsets, start, "right") - 1
                matches = {
                    "phrase": phrases.take(phrase_idx),
                    "doc_id": doc_ids.take(row),
                    "start": start - doc_offsets[row],
                    "stop": stop - doc_offsets[row],
                    "segment": np.full(len(row), segment),
                    "row": row.astype(np.int32),
                }
                yield pa.record_batch(matches).filter(stop <= doc_offsets[row + 1])
