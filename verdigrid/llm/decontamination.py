"""Detect and remove benchmark passages in a training corpus using its positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.llm.frames import unpack_columns, pack_columns
from verdigrid.llm.phrase_index import (
    ROW_KEY,
    PhraseIndex,
    split_index_words,
    remove_word_spans,
)
from verdigrid.llm.staging import observed, stored
from verdigrid.operators.skew import lookup_join


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 10,
    slack: int = 0,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each indexed row.

    Each benchmark item is split into n-grams of ``window_words`` words; a shorter item is a single n-gram. A
    document word is a hit if it falls within an n-gram match, which may contain up to ``slack`` extra words.
    ``spans`` are the maximal runs of hits, from ``start`` up to but excluding ``stop``. ``item_ids`` lists the
    distinct ids of the items with a matching n-gram, as sorted strings.

    Items that are null or have no words match nothing. Rows with the same id count as one item; a row with a null
    id produces hits but is not listed. Other columns are ignored. With an empty benchmark no document is
    contaminated, and an empty index returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select(
        F.col(id_column).cast("string").alias("item_id"),
        split_index_words(F.col(text_column)).alias("words"),
    )
    ngram_starts = with_exprs(
        items,
        first=f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))",
    )
    ngrams = ngram_starts.selectExpr(
        "item_id", f"array_join(slice(words, first, {window_words}), ' ') AS phrase"
    )
    ngrams = observed(ngrams.distinct())

    matches = index.search(ngrams.frame, slack)
    matched_items = lookup_join(
        matches.select(*ROW_KEY, "phrase").distinct(), ngrams, ["phrase"], ROW_KEY
    )
    items_per_doc = matched_items.groupBy(*ROW_KEY).agg(
        *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
    )
    joined = (
        index.documents()
        .join(_merge_hit_spans(matches), list(ROW_KEY), "left")
        .join(items_per_doc, list(ROW_KEY), "left")
    )
    return joined.select(
        "doc_id",
        "n_words",
        *aliased_exprs(
            n_hit="coalesce(n_hit, 0)",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
        ),
        *aliased_exprs(contaminated="n_hit IS NOT NULL"),
    )


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slack: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Remove the ``spans`` found by :func:`detect_contamination` from each text, and add ``n_hit`` and ``item_ids``.

    All other characters are preserved, so the words around a removed span stay separated. Matching runs on the
    input only, not on the cleaned text. All rows are kept, including duplicates, and uncontaminated or null texts
    are unchanged. Texts may be of any length. Other columns are preserved unless they share a name with an output
    column, and empty input returns no rows.
    """
    # Materialize the generated ids so that they identify rows reliably, regardless of the input's own ids.
    packed = stored(pack_columns(documents, number=F.monotonically_increasing_id()))
    text = F.col("row").getField(text_column).cast("string")
    index = PhraseIndex.build(
        packed.select("number", text.alias("text")), id_column="number"
    )
    hits = detect_contamination(index, benchmark, window_words, slack).where(
        "contaminated"
    )
    hits = observed(hits.withColumnRenamed("doc_id", "number"))
    # Only send contaminated texts to the Python workers.
    cleaned_text = remove_word_spans(
        F.when(F.col("contaminated"), text), F.col("spans")
    )
    return unpack_columns(
        packed.join(hits.for_join(), "number", "left"),
        **{text_column: F.when(F.col("contaminated"), cleaned_text).otherwise(text)},
        n_hit=F.expr("coalesce(n_hit, 0)"),
        item_ids=F.expr("coalesce(item_ids, array())"),
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``, and count their words as ``n_hit``."""
    window_spec = f"PARTITION BY {', '.join(ROW_KEY)} ORDER BY start, stop"
    previous_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_exprs(matches, opens=f"IF(start <= {previous_max_stop}, 0, 1)")
    spans = with_exprs(flagged, run=f"sum(opens) OVER ({window_spec})").groupBy(
        *ROW_KEY, "run"
    )
    spans = spans.agg(*aliased_exprs(start="min(start)", stop="max(stop)")).groupBy(
        *ROW_KEY
    )
    return spans.agg(
        *aliased_exprs(
            n_hit="sum(stop - start)",
            spans="sort_array(collect_list(struct(start, stop)))",
        )
    )
