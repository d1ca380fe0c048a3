"""Collocation extraction: find phrases whose words co-occur far more often than expected by chance.

Only maximum-length n-grams are counted, one starting at each word and padded with nulls. Every shorter
phrase is a prefix of these n-grams, so a ROLLUP over the word columns gives the counts for all lengths.

A phrase cannot be more frequent than any bigram it contains, so n-grams are also truncated at the first rare
bigram. This preserves all counts that reach the threshold and lets most n-grams be combined before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs
from verdigrid.llm.batches import rebatch_by_bytes
from verdigrid.llm.frames import skew_join, text_or_empty, with_prefix_sums
from verdigrid.llm.kernels.arrays import GOLDEN_GAMMA, mix64, offsets_to_segment_ids
from verdigrid.llm.kernels.spelled_words import SpelledWords, build_normalization_table
from verdigrid.llm.staging import observed, stored
from verdigrid.storage.scratch import create_scratch_folder

UNKNOWN_LANGUAGE = "und"
PORTION_BYTES = 6 << 20
# Maximum bigram filter size (32 MB). A fuller filter has more false positives, which costs time but not correctness.
SIEVE_BITS = 1 << 28

_FILTER_BITS_PER_PAIR = 64
_NORMALIZATION_TABLE = build_normalization_table(
    blanks=b"\t", breaks=b".,;:!?\x0b\x0c\r"
)


def count_phrases(
    documents: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Count phrases of up to ``max_words`` words per language, keeping those with at least ``min_count`` occurrences.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. The empty phrase holds the language's total word count.
    A-Z are lowercased, words are split on spaces and tabs, and phrases never cross a line break or any of
    ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. Null text is treated as empty and a
    null language as 'und'. Texts may be of any length, other columns are ignored, and empty input returns no rows.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1")
    language = F.coalesce(
        F.col(language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = documents.select(
        language.alias("lang"),
        F.xxhash64(language).alias("salt"),
        text_or_empty(text_column).alias("text"),
    )
    word_columns = [f"word{position}" for position in range(max_words)]
    with create_scratch_folder(documents.sparkSession) as scratch_dir:
        runs = stored(
            _count_word_runs(texts, _Sieve.of(texts, min_count, scratch_dir)),
            scratch_dir,
        )
        ngram_counts = stored(
            _explode_windows(runs, word_columns)
            .groupBy("lang", *word_columns)
            .agg(*aliased_exprs(count="sum(count)")),
            scratch_dir,
        )
        prefix_counts = ngram_counts.rollup("lang", *word_columns).agg(
            *aliased_exprs(
                words=f"{max_words} - bit_count(grouping_id())", count="sum(count)"
            )
        )
        # Prefixes that include null padding are not valid phrases.
        non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in word_columns)
        phrases = prefix_counts.where(
            f"words = {non_null_count} AND count >= {int(min_count)}"
        )
        return stored(
            phrases.select(
                "lang",
                F.concat_ws(" ", *word_columns).alias("phrase"),
                "words",
                "count",
            )
        )


def collocations(
    phrase_counts: DataFrame, top_k: int = 2000, nested_percent: int = 100
) -> DataFrame:
    """Return the ``top_k`` multi-word phrases per language from the output of :func:`count_phrases`.

    A phrase that occurs ``a`` times in ``n`` words is split into two parts that occur ``l`` and ``r`` times.
    Its ``score`` is the minimum of floor(1000 * a * n / (l * r)) over all splits, computed exactly; ties go to
    the first split. A phrase is dropped if a longer phrase containing it has at least ``nested_percent`` percent
    of its count. ``rank`` starts at 1, ordered by score descending, ``a`` descending, then the phrase's bytes.
    """
    candidates = phrase_counts.where("words > 1").selectExpr(
        "lang", "phrase", "words", "count AS a"
    )
    splits = _drop_subsumed_phrases(candidates, nested_percent).withColumn(
        "cut", F.expr("explode(sequence(1, words - 1))")
    )
    part_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - words)",
    }
    for count_column, part_expr in part_exprs.items():
        part_counts = phrase_counts.selectExpr(
            "lang", "phrase AS part", f"count AS {count_column}"
        )
        splits = skew_join(
            splits.withColumn("part", F.expr(part_expr)),
            part_counts,
            ["lang", "part"],
            count_column,
            F.col("phrase"),
        )
    word_totals = phrase_counts.where("words = 0").selectExpr("lang", "count AS n")
    splits = skew_join(splits, word_totals, ["lang"], "n", F.col("phrase"))

    score_expr = "(1000 * CAST(a AS DECIMAL(38)) * n) div (CAST(l AS DECIMAL(38)) * r)"
    min_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        *aliased_exprs(weakest=f"min(struct({score_expr} AS score, cut, l, r))")
    )
    scored = stored(
        min_splits.select(
            "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
        )
    )

    # Rank with a range-partitioned sort to avoid sending all of a language's phrases to one task.
    numbered = with_prefix_sums(
        scored, ["lang", F.desc("score"), F.desc("a"), "phrase"], place=F.lit(1)
    )
    language_sizes = scored.groupBy("lang").agg(*aliased_exprs(phrases="count(*)"))
    language_offsets = with_prefix_sums(
        language_sizes, ["lang"], start=F.col("phrases")
    )
    ranked = skew_join(numbered, language_offsets, ["lang"], "phrases", F.col("phrase"))
    return ranked.selectExpr(
        "lang", "place - start + 1 AS rank", *scored.columns[1:]
    ).where(F.col("rank") <= top_k)


def _drop_subsumed_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer phrase. The most frequent superphrase is always just one word longer."""
    subphrases_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    superphrase_counts = candidates.where("words > 2").selectExpr(
        "lang", f"{subphrases_expr} AS phrase", "a"
    )
    superphrase_counts = superphrase_counts.groupBy("lang", "phrase").agg(
        *aliased_exprs(longer="max(a)")
    )
    is_subsumed = f"100 * CAST(longer AS DECIMAL(38)) >= {int(nested_percent)} * CAST(a AS DECIMAL(38))"
    return (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .where(f"({is_subsumed}) IS NOT TRUE")
        .drop("longer")
    )


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter of frequent bigrams, with no false negatives and few false positives."""

    slots: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, min_count: int, scratch_dir: str) -> "_Sieve":
        batch_bytes = PORTION_BYTES

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", batch_bytes):
                words = SpelledWords.of(batch["text"], _NORMALIZATION_TABLE)
                bigram_hashes, counts = np.unique(
                    _hash_bigrams(batch, words)[words.continued()], return_counts=True
                )
                yield pa.record_batch({"pair": bigram_hashes, "count": counts})

        bigram_counts = (
            texts.mapInArrow(count_bigrams, "pair INT, count BIGINT")
            .groupBy("pair")
            .agg(*aliased_exprs(count="sum(count)"))
        )
        frequent_bigrams = observed(
            bigram_counts.where(F.col("count") >= min_count).select("pair"), scratch_dir
        )
        num_slots = min(
            1 << (frequent_bigrams.rows * _FILTER_BITS_PER_PAIR // 64).bit_length(),
            SIEVE_BITS // 64,
        )
        slot_bits = frequent_bigrams.frame.groupBy(
            *aliased_exprs(slot=f"shiftright(pair, 6) & {num_slots - 1}")
        )
        slot_bits = slot_bits.agg(
            *aliased_exprs(bits="bit_or(shiftleft(1L, pair & 63))")
        ).toArrow()
        slots = np.zeros(num_slots, np.int64)
        slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return cls(slots)

    def passes(self, bigram_hashes: np.ndarray) -> np.ndarray:
        return (
            self.slots[(bigram_hashes >> 6) & (len(self.slots) - 1)]
            >> (bigram_hashes & 63)
            & 1
        ).astype(bool)


def _hash_bigrams(batch: pa.RecordBatch, words: SpelledWords) -> np.ndarray:
    """Return a 32-bit hash of (language, word, next word) for each word. Collisions can only overestimate counts."""
    hashes = words.hashes()
    salts = np.repeat(batch["salt"].to_numpy().view(np.uint64), np.diff(words.offsets))
    return mix64((hashes ^ salts) * GOLDEN_GAMMA + np.roll(hashes, -1)).astype(np.int32)


def _count_word_runs(texts: DataFrame, bigram_filter: _Sieve) -> DataFrame:
    """Split texts at phrase boundaries and rare bigrams, and ``count`` each distinct ``run`` of words per language."""
    broadcast_slots = texts.sparkSession.sparkContext.broadcast(bigram_filter.slots)
    batch_bytes = PORTION_BYTES

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            words = SpelledWords.of(batch["text"], _NORMALIZATION_TABLE)
            continues_run = words.continued() & _Sieve(broadcast_slots.value).passes(
                _hash_bigrams(batch, words)
            )
            languages = batch["lang"].take(
                offsets_to_segment_ids(words.offsets)[~continues_run]
            )
            runs = pa.table({"lang": languages, "run": words.strings(continues_run)})
            run_counts = runs.group_by(["lang", "run"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from run_counts.select(["lang", "run", "count_all"]).to_batches()

    partial_counts = texts.mapInArrow(
        count_runs, "lang STRING, run STRING, count_all BIGINT"
    )
    return partial_counts.groupBy("lang", "run").agg(
        *aliased_exprs(count="sum(count_all)")
    )


def _explode_windows(runs: DataFrame, word_columns: list[str]) -> DataFrame:
    """Return the n-gram starting at each word of a run in ``word_columns``, null-padded past the end of the run."""
    # Repartition before exploding so that the window over each run's words needs no further shuffle.
    partitioned = runs.withColumn("deal", F.hash("lang", "run")).repartition("deal")
    numbered = partitioned.withColumn("number", F.monotonically_increasing_id())
    words = numbered.selectExpr(
        "deal",
        "number",
        "lang",
        "count",
        "posexplode(split(run, ' ')) AS (place, word)",
    )
    run_window = Window.partitionBy("deal", "number").orderBy("place")
    next_words = (
        F.lead("word", offset).over(run_window).alias(name)
        for offset, name in enumerate(word_columns)
        if offset
    )
    return words.select(
        "lang", F.col("word").alias(word_columns[0]), *next_words, "count"
    )
