"""Weighted MinHash document fingerprints (consistent weighted sampling), using only built-in Spark functions.

Each sample of a fingerprint is the pair (term, step) that Ioffe's method (2010) selects from a text's
weighted terms. Two texts select the same pair with a probability equal to their generalised Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the maximum weights.

For every term and sample the method draws r and c from Gamma(2, 1) and beta from Uniform(0, 1), sets
step = floor(ln(weight) / r + beta), and selects the minimum a = c / exp(r * (step - beta + 1)). Here
r * beta = -ln(u1), r * (1 - beta) = -ln(u2) and c = -ln(u3 * u4) for hash-derived uniform values. This has the
same distribution and gives a = c * u2 * (u1 * u2) ** step, where the step is 0 unless weight * u2 >= 1.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import (
    double_literal,
    aliased_exprs,
    with_exprs,
    with_exprs_once,
)
from verdigrid.llm.frames import WORD_PATTERN, text_or_empty
from verdigrid.llm.staging import observed
from verdigrid.operators.skew import lookup_join

_SAMPLE_WIDTH = 4
# The minimum a is exponentially distributed with the text's total weight as its rate, so it exceeds this multiple
# of its mean in only one of 500 million samples. Draws guaranteed to exceed it are pruned before computing any
# logarithm. If a sample has no draw below the ceiling, the text is recomputed without pruning.
_CEILING = 20


def fingerprints(
    documents: DataFrame,
    num_samples: int = 64,
    term_words: int = 2,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``key_columns`` and a ``fingerprint`` of ``num_samples`` four-digit hex samples for each text.

    Terms are shingles of ``term_words`` words, weighted by term frequency. A shorter text is a single term, as
    are null, empty and blank texts, which all share one fingerprint. Rows with the same keys and text are
    deduplicated. No shuffle is needed if the input is already partitioned by a subset of the keys.
    Texts may be of any length, other columns are ignored, and empty input returns no rows.
    """
    keys = [f"key_{i}" for i in range(len(key_columns))]
    text = text_or_empty(text_column)
    texts = documents.select(
        *(F.col(name).alias(key) for name, key in zip(key_columns, keys)),
        text.alias("text"),
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    first_pass = observed(
        _compute_weighted_minhash(
            _compute_term_weights(texts, term_words, seed, _CEILING), keys, num_samples
        ),
        sure="bool_and(sure)",
    )
    signatures = first_pass.frame.where("sure")
    if first_pass.facts["sure"] is False:
        incomplete_keys = first_pass.frame.where("NOT sure").select(
            F.struct(*keys, "content").alias("identity")
        )
        retry_texts = lookup_join(
            texts.withColumn("identity", F.struct(*keys, "content")),
            incomplete_keys,
            ["identity"],
            keys,
        )
        signatures = signatures.union(
            _compute_weighted_minhash(
                _compute_term_weights(
                    retry_texts, term_words, seed, sys.float_info.max
                ),
                keys,
                num_samples,
            )
        )
    return signatures.select(
        *(F.col(key).alias(name) for name, key in zip(key_columns, keys)), "fingerprint"
    )


def estimate_similarity(a: Column, b: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    positions = F.sequence(F.lit(1), F.length(a), F.lit(_SAMPLE_WIDTH))
    return F.size(
        F.filter(positions, lambda pos: _get_sample(a, pos) == _get_sample(b, pos))
    ) / F.size(positions)


def _get_sample(fingerprint: Column, position: Column) -> Column:
    return F.substring(fingerprint.cast("binary"), position, _SAMPLE_WIDTH)


def _compute_weighted_minhash(
    terms: DataFrame, keys: Sequence[str], num_samples: int
) -> DataFrame:
    """Compute each text's ``fingerprint``; ``sure`` is true if every sample's minimum draw is below the ceiling."""
    draws = terms.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1)))
    )
    draws = with_exprs(draws, bits="xxhash64(term ^ sample)")
    draws = with_exprs(
        draws,
        u1=_hash_to_uniform("xxhash64(bits)", 32, 32),
        u2=_hash_to_uniform("bits", 32, 32),
        u34=f"{_hash_to_uniform('bits', 16, 16)} * {_hash_to_uniform('bits', 0, 16)}",
    )
    # Prune on a lower bound for a, which holds because c >= 1 - u3 * u4 and no step overshoots ln(weight) by more than r.
    draws = draws.where(
        "(1 - u34) * if(weight * u2 < 1, u2, u1 * u2 / weight) < ceiling"
    )
    draws = with_exprs(
        draws, step="if(weight * u2 < 1, 0, floor(ln(u1 / weight) / ln(u1 * u2)))"
    )
    draws = with_exprs(
        draws,
        a="-ln(u34) * u2 * if(step = 0, 1, pow(u1 * u2, step))",
        label="xxhash64(bits, step)",
    )

    min_draws = (
        draws.where("a < ceiling")
        .groupBy(*keys, "content", "sample")
        .agg(*aliased_exprs(label="min_by(label, a)"))
    )
    hex_digits = (
        f"lower(lpad(hex(label & {16**_SAMPLE_WIDTH - 1}), {_SAMPLE_WIDTH}, '0'))"
    )
    ordered_samples = (
        f"sort_array(collect_list(struct(sample, {hex_digits} AS digits))).digits"
    )
    signature_aggs = aliased_exprs(
        fingerprint=f"array_join({ordered_samples}, '')",
        sure=f"count(*) = {num_samples}",
    )
    return min_draws.groupBy(*keys, "content").agg(*signature_aggs)


def _compute_term_weights(
    df: DataFrame, term_words: int, seed: int, ceiling_factor: float
) -> DataFrame:
    """Return each distinct ``term`` of a text with its frequency as ``weight``, counted by sorting to avoid a shuffle."""
    passthrough_columns = [name for name in df.columns if name != "text"]
    shingle_words = ", ".join(
        f"get(words, at + {offset})" for offset in range(term_words)
    )
    df = with_exprs_once(df, words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)")
    df = with_exprs_once(
        df,
        terms=f"transform(sequence(0, greatest(size(words) - {term_words}, 0)), at -> xxhash64({seed}L, {shingle_words}))",
    )
    df = with_exprs_once(
        df,
        terms="sort_array(terms)",
        ceiling=f"{double_literal(ceiling_factor)} / size(terms)",
    )
    df = with_exprs_once(
        df,
        ends="filter(sequence(1, size(terms)), at -> NOT terms[at - 1] <=> get(terms, at))",
    )
    return df.selectExpr("*", "posexplode(ends) AS (number, stop)").selectExpr(
        *passthrough_columns,
        "ceiling",
        "terms[stop - 1] AS term",
        "double(stop - coalesce(get(ends, number - 1), 0)) AS weight",
    )


def _hash_to_uniform(hash_expr: str, bit_offset: int, num_bits: int) -> str:
    """Return a SQL expression that maps ``num_bits`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({hash_expr}, {bit_offset}) & {2**num_bits - 1}L) + 0.5D) * {double_literal(2.0**-num_bits)}"
