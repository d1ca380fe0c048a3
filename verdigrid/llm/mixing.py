"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its documents in shuffled order, repeated up to the maximum number of epochs.
A document's virtual finish time is its queue's cumulative word count, including the document itself,
divided by the source's weight. Ordering by finish time keeps the sources proportional to their weights
in every prefix of the mix, and redistributes an exhausted source's share to the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import double_literal, aliased_exprs
from verdigrid.llm.frames import (
    WORD_PATTERN,
    skew_join,
    text_or_empty,
    with_prefix_sums,
    unpack_columns,
    pack_columns,
)
from verdigrid.llm.staging import observed, stored

# Weights are summed as decimals so the total does not depend on summation order.
_WEIGHT_TYPE = "DECIMAL(28, 12)"


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``usage`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target``, and how many copies (``repeats``) and words (``taken``) are in the mix.
    ``documents`` has one row per selected copy of an input row, with its zero-based ``epoch`` and its
    ``position``, the word offset in the mix.
    """

    usage: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MixResult:
    """Sample documents by ``weights`` (``source``, ``weight``) to fill a word ``budget``, by default the corpus size.

    A source's target is its share of the budget, capped at ``max_epochs`` times its size; the excess is
    redistributed by weight. Whole documents are selected until the total is closest to the budget, and
    every source ends within one of its own documents of its target. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight, and null or blank texts, are
    never selected. Rows with the same ID, source and text are each counted, but one of them represents
    them all in the output. Empty input produces an empty mix.
    """
    text = text_or_empty(text_column)
    source = F.col(source_column).cast("string")
    doc_id = F.col(id_column).cast("long")
    # Two independent hashes form the row key; the first also sets the shuffled order.
    keyed_rows = pack_columns(
        documents,
        draw=F.xxhash64(F.lit(seed), doc_id, source, text),
        tag=F.hash(doc_id, source, text),
    )
    doc_sizes = stored(
        keyed_rows.select(
            "draw",
            "tag",
            F.col("row").getField(id_column).cast("long").alias("doc_id"),
            _null_safe_source_key(F.col("row").getField(source_column)),
            F.regexp_count(text_or_empty(f"row.{text_column}"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources, budget = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    joined = skew_join(doc_sizes, sources, ["source"], "documents", F.col("draw"))
    queued = with_prefix_sums(
        joined, ["queue", "draw", "tag"], slot=F.lit(1), earlier=F.col("size")
    )
    queued = stored(queued)

    candidates = queued.where("size > 0 AND weight > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    # Truncate each queue at the document that reaches its target, to avoid sorting rows that cannot be selected.
    candidates = candidates.withColumn(
        "ahead", F.expr("epoch * source_size + earlier - queue_start")
    ).where("ahead < target")
    candidates = candidates.selectExpr(
        "slot",
        "draw",
        "tag",
        "epoch",
        "size",
        "(ahead + size) / double(weight) AS finish",
    )
    selected = with_prefix_sums(
        candidates, ["finish", "slot", "epoch"], position=F.col("size")
    )
    selected = selected.where(f"2 * position + size <= {2 * budget}L")

    usage = queued.join(
        selected.groupBy("slot").agg(*aliased_exprs(repeats="count(*)")), "slot", "left"
    ).fillna({"repeats": 0})
    usage = usage.selectExpr(
        "doc_id",
        "source.name AS source",
        "size",
        "source_size",
        "target",
        "repeats",
        "repeats * size AS taken",
    )
    selected_rows = keyed_rows.dropDuplicates(["draw", "tag"]).join(
        selected, ["draw", "tag"]
    )
    return MixResult(
        usage,
        unpack_columns(selected_rows, epoch=F.col("epoch"), position=F.col("position")),
    )


def build_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("rank") % len(cycle)].alias("weight"),
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return F.struct(source.cast("string").alias("name")).alias("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return each source's ``target``, ``queue`` index and ``queue_start`` word offset, plus the resolved budget."""
    source_weights = weights.groupBy(_null_safe_source_key(F.col("source"))).agg(
        F.max(F.col("weight").try_cast(_WEIGHT_TYPE)).alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size)", documents="count(*)")
    )
    sources = sources.join(source_weights, "source", "left").withColumn(
        "weight", F.expr("greatest(weight, 0)")
    )
    sources = observed(sources, words="sum(source_size)", weight="string(sum(weight))")
    budget = (sources.facts["words"] or 0) if budget is None else budget

    # Water-filling: sources are exhausted in this order. Assuming all sources before a given one are exhausted
    # gives a lower bound on the words per unit of weight for the rest, and the largest bound is exact.
    exhaustion_order = [
        F.expr("try_divide(source_size, double(weight))").asc_nulls_last(),
        "source",
    ]
    ranked = with_prefix_sums(
        sources.frame,
        exhaustion_order,
        queue=F.lit(1),
        queue_start=F.col("source_size"),
        dry=F.col("weight"),
    )
    remaining_weight_expr = (
        f"double(CAST('{sources.facts['weight'] or 0}' AS DECIMAL(38, 12)) - dry)"
    )
    words_per_weight = ranked.where("weight > 0").selectExpr(
        f"max(try_divide({budget}L - {max_epochs} * queue_start, {remaining_weight_expr}))"
    )
    target_expr = f"least(double({max_epochs} * source_size), {double_literal(words_per_weight.first()[0] or 0)} * double(weight))"
    return ranked.drop("dry").withColumn("target", F.expr(target_expr)), budget
