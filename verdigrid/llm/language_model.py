"""Training and scoring for a trigram language model stored in sharded Elias-Fano tries.

A text's tokens are its ASCII-lowercased words plus one end-of-text token. The model uses interpolated
absolute discounting (Ney, Essen and Kneser 1994) on top of an additively smoothed unigram model:

    P(c | a b) = alpha(a b c) + backoff(a b) * (alpha(b c) + backoff(b) * P(c))

Here alpha is an n-gram's discounted probability, (count - discount) / context count, and a context's
backoff weight is its remaining probability mass. Both are rounded down when quantized, so no context's
probabilities sum to more than 1.

No task loads the full vocabulary or model. Texts are grouped into *chunks*, keyed by the ``slab`` column.
Each chunk looks up its distinct words in the vocabulary table and sends its distinct trigrams to a shard
chosen by their first two words, which spreads a frequent word across all shards. To limit skew, trigrams
that start with two very frequent words are first partitioned by all three words and pre-aggregated, so a
shard receives at most one record per distinct successor of such a bigram.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.sql import double_literal, aliased_exprs, union_all
from verdigrid.llm.batches import rebatch_by_bytes, iter_sorted_groups
from verdigrid.llm.binary_files import BinaryFolder
from verdigrid.llm.frames import select_id_and_text, text_or_empty
from verdigrid.llm.kernels.arrays import (
    factorize_rows,
    list_array,
    offsets_to_segment_ids,
    find_run_starts,
)
from verdigrid.llm.kernels.elias_fano import Trie
from verdigrid.llm.kernels.words import Words
from verdigrid.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    pack_columns,
    unpack_messages,
    unpack_columns,
)
from verdigrid.llm.staging import (
    observed,
    compute_partition_count,
    stored,
    materialize_to_parquet,
)
from verdigrid.storage.files import Location
from verdigrid.storage.scratch import (
    MaterializedFrame,
    resolve_output_folder,
    create_scratch_folder,
)

SLAB_TEXT_BYTES = 4 << 20
# Approximate number of corpus trigrams per trie, and of vocabulary lookups per task.
SHARD_ENTRIES = 750_000
# Log2 probabilities are quantized to this many steps per bit, which lowers a probability by at most 2.2%.
QUANTIZATION_STEPS_PER_BIT = 32
# Scoring runs in this many waves, so only one wave's lookup requests and responses are on disk at a time.
_TASK_WAVES = 2
# Keeps floating-point error in the logarithm from rounding an exact power of two down by one step.
_EPSILON = 1e-12

# Words are identified by 64-bit hashes; these two values mark the start and end of a text.
_START, _END = 0, 1
_CHUNK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, size BIGINT, types BIGINT, tokens BINARY, words BINARY"
)
_ENCODED_SCHEMA = "slab BIGINT, doc_ids ARRAY<BIGINT>, tokens BINARY, entries BINARY"
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in ``folder`` as a ``vocabulary`` table, one file per shard in ``tries``, and ``model.json``."""

    folder: str
    shards: int
    tokens: int
    types: int
    additive: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        discount: float = 0.75,
        additive: float = 0.1,
        text_column: str = "text",
    ) -> "LanguageModel":
        """Train on all texts and write the model to a new ``folder``, or to a scratch folder by default.

        ``discount`` must be below 1, so even an n-gram seen once has a nonzero discounted probability in the tries.
        Null texts are treated as empty, and duplicate rows are each counted.
        A model trained on an empty DataFrame assigns probability 1 to every token.
        """
        if not 0 < discount < 1 or additive <= 0:
            raise ValueError(
                "discount must be above 0 and below 1, and additive above 0"
            )
        spark = documents.sparkSession
        folder = resolve_output_folder(spark, folder)
        texts = documents.select(
            F.lit(None).cast("long").alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        with create_scratch_folder(spark) as scratch:
            with create_scratch_folder(spark) as chunk_scratch:
                hashed_chunks = _build_chunks(texts, chunk_scratch)
                count_expr = f"if(word = {_START}, NULL, count)"
                counts = observed(
                    _build_vocabulary(hashed_chunks),
                    scratch,
                    tokens=f"sum({count_expr})",
                    types=f"count({count_expr})",
                )
                chunks = _encode_chunks(
                    hashed_chunks,
                    counts.frame.withColumn("backoff", F.lit(0)),
                    counts.rows,
                    scratch,
                )
            num_tokens = counts.facts["tokens"] or 0
            num_types = counts.facts["types"] or 0
            model = cls(
                folder,
                compute_partition_count(spark, num_tokens, SHARD_ENTRIES),
                num_tokens,
                num_types,
                additive,
            )

            successor_stats = stored(
                model._build_tries(chunks.frame, discount), scratch
            ).groupBy("id")
            discounted_counts = successor_stats.agg(
                *aliased_exprs(
                    kept=f"sum(uses) - {double_literal(discount)} * sum(followers)"
                )
            )
            backoff_expr = f"coalesce(ceil(-log2(1 - kept / count) * {QUANTIZATION_STEPS_PER_BIT} - {_EPSILON}), 0) AS backoff"
            vocabulary = counts.frame.join(discounted_counts, "id", "left").selectExpr(
                "word", "id", "count", backoff_expr
            )
            materialize_to_parquet(vocabulary, f"{folder}/vocabulary")
        Location(spark, f"{folder}/model.json").publish_text(json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(
            **json.loads(Location(spark, f"{folder}/model.json").read_text())
            | {"folder": str(folder)}
        )

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``base_score`` is the text's log10 probability under the unigram model, and ``score`` under the full
        model. A null or blank text has only the end-of-text token. IDs are passed through, so rows with null
        or duplicate IDs are scored too. Other columns are ignored, and empty input produces no rows.
        """
        spark = documents.sparkSession
        texts = select_id_and_text(documents, id_column, text_column)
        tries = BinaryFolder.at(spark, f"{self.folder}/tries")
        request_route = Route.to(self.shards)
        with create_scratch_folder(spark) as scratch:
            with create_scratch_folder(spark) as chunk_scratch:
                vocabulary = spark.read.parquet(f"{self.folder}/vocabulary")
                chunks = _encode_chunks(
                    _build_chunks(texts, chunk_scratch), vocabulary, self.types, scratch
                )
            response_route = Route.to(chunks.rows)

            def build_requests(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in _iter_chunks(batches):
                    _, trigrams, _ = chunk.questions()
                    a, b, c = chunk.ids[trigrams]
                    yield from request_route.send(
                        chunk.name, self._shard_of(a, b), a, b, c
                    ).to_batches()

            def look_up_trigrams(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for shard, messages in iter_sorted_groups(batches, "address"):
                    trie = Trie(tries.view(_shard_file_name(shard)))
                    for batch in rebatch_by_bytes(messages, "payload", 2 << 20):
                        chunk_ids, *word_ids = unpack_messages(batch)
                        yield from response_route.send(
                            shard, chunk_ids, *trie.walk(*word_ids)
                        ).to_batches()

            def score_wave(wave_df: DataFrame) -> DataFrame:
                # Any task can memory-map any trie, so Spark is free to split the requests for a skewed shard.
                requests = request_route.deliver(
                    wave_df.mapInArrow(build_requests, MESSAGE_SCHEMA)
                ).hint("rebalance", "address")
                responses = response_route.deliver(
                    requests.sortWithinPartitions("address").mapInArrow(
                        look_up_trigrams, MESSAGE_SCHEMA
                    )
                )
                cogrouped = wave_df.groupBy("slab").cogroup(
                    responses.groupBy("address")
                )
                return stored(
                    cogrouped.applyInArrow(
                        lambda rows, messages: self._score_slab(rows, messages),
                        _SCORES_SCHEMA,
                    )
                )

            return union_all(
                [
                    score_wave(
                        chunks.frame.where(f"pmod(slab, {_TASK_WAVES}) = {wave}")
                    )
                    for wave in range(_TASK_WAVES)
                ]
            )

    def _shard_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            pd.util.hash_array(first * 1_000_003 + second) % np.uint64(self.shards)
        ).astype(np.int64)

    def _build_tries(self, chunks: DataFrame, discount: float) -> DataFrame:
        """Return the distinct (``followers``) and total (``uses``) successor counts per trie and first word ``id``.

        Evaluating the returned DataFrame writes the trie files as a side effect.
        """
        spark = chunks.sparkSession
        route = Route.to(self.shards)
        shard_entries = SHARD_ENTRIES
        tries = BinaryFolder.at(spark, f"{self.folder}/tries")

        def count_trigrams(
            batches: Iterator[pa.RecordBatch], common: bool
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                is_frequent = (chunk.counts > shard_entries)[chunk.tokens]
                _, trigrams, inverse = chunk.trigrams(
                    (is_frequent[:-1] & is_frequent[1:]) == common
                )
                a, b, c = chunk.ids[trigrams]
                shard = (
                    self._shard_of(a + (b << 20), c) if common else self._shard_of(a, b)
                )
                columns = (a, b, c, chunk.counts[trigrams[0]], np.bincount(inverse))
                yield from route.send(chunk.name, shard, *columns).to_batches()

        def combine_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for address, messages in iter_sorted_groups(batches, "address"):
                table = _aggregate_trigram_counts(messages)
                yield from route.send(
                    address, self._shard_of(*table[:2]), *table
                ).to_batches()

        def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, messages in iter_sorted_groups(batches, "address"):
                levels, successor_stats = _levels(
                    *_aggregate_trigram_counts(messages), discount
                )
                with tries.create(_shard_file_name(shard)) as stream:
                    stream.write(Trie.serialise(levels))
                yield successor_stats

        def partition_by_address(messages: DataFrame) -> DataFrame:
            return messages.repartition("address").sortWithinPartitions("address")

        rare, common = (
            route.deliver(
                chunks.mapInArrow(partial(count_trigrams, common=c), MESSAGE_SCHEMA)
            )
            for c in (False, True)
        )
        combined = route.deliver(
            partition_by_address(common).mapInArrow(combine_counts, MESSAGE_SCHEMA)
        )
        shard_placeholders = spark.range(self.shards).selectExpr(
            "id AS address", "binary(NULL) AS payload"
        )
        messages = partition_by_address(union_all([rare, combined, shard_placeholders]))
        return messages.mapInArrow(
            write_tries, "id BIGINT, followers BIGINT, uses BIGINT"
        )

    def _score_slab(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = next(_iter_chunks(rows.to_batches()))
        positions, trigrams, inverse = chunk.questions()
        bigram_alpha, bigram_backoff, trigram_alpha = np.zeros(
            (3, len(chunk.tokens)), np.int16
        )
        if len(responses):
            # Each shard responds in request order, so requests need no IDs.
            response_shards, *codes = unpack_messages(responses)
            request_shards = self._shard_of(*chunk.ids[trigrams[:2]])
            response_indices = np.empty(len(request_shards), np.int64)
            shard_dtype = np.min_scalar_type(self.shards)
            response_indices[
                np.argsort(request_shards.astype(shard_dtype), kind="stable")
            ] = np.argsort(response_shards.astype(shard_dtype), kind="stable")
            (
                bigram_alpha[positions],
                bigram_backoff[positions + 1],
                trigram_alpha[positions + 1],
            ) = (column[response_indices[inverse]] for column in codes)

        backoff_table = 2.0 ** (-np.arange(1 << 15) / QUANTIZATION_STEPS_PER_BIT)
        alpha_table = np.append(0, backoff_table[1:])
        unigram_probs = (chunk.counts + self.additive) / (
            self.tokens + self.additive * (self.types + 1)
        )
        probs = (
            alpha_table[bigram_alpha]
            + backoff_table[chunk.backoff][np.roll(chunk.tokens, 1)]
            * unigram_probs[chunk.tokens]
        )
        probs = alpha_table[trigram_alpha] + backoff_table[bigram_backoff] * probs
        starts = np.flatnonzero(chunk.tokens == chunk.tokens[0])

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[starts] = 0
            return np.add.reduceat(values, starts)[:-1]

        return pa.table(
            {
                "doc_id": rows["doc_ids"][0].values,
                "n_tokens": np.diff(starts) - 1,
                "n_known": sum_per_text(np.minimum(chunk.counts, 1)[chunk.tokens]),
                "base_score": sum_per_text(np.log10(unigram_probs)[chunk.tokens]),
                "score": sum_per_text(np.log10(probs)),
            }
        )


@dataclass(frozen=True)
class _TokenChunk:
    """Texts concatenated into one ``tokens`` array, with a start token before each text and after the last.

    Tokens index the chunk's distinct words, whose ``ids``, ``counts`` and ``backoff`` come from the vocabulary.
    """

    name: int
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    backoff: np.ndarray

    def questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the :meth:`trigrams` to look up: those whose first word has successors in the model."""
        return self.trigrams((self.backoff > 0)[self.tokens[:-1]])

    def trigrams(
        self, bigram_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract the trigrams that start with a bigram selected by ``bigram_mask``.

        Returns the middle-token positions, the distinct trigrams, and the trigram index for each position.
        """
        positions = (
            np.flatnonzero(bigram_mask & (self.tokens[1:] != self.tokens[0])) + 1
        )
        unique_indices, inverse = factorize_rows(
            *(self.tokens[positions + offset] for offset in (-1, 0, 1))
        )
        return (
            positions,
            self.tokens[positions[unique_indices] + np.array([[-1], [0], [1]])],
            inverse,
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenChunk]:
    for batch in batches:
        for chunk_id, tokens, entries in zip(
            batch["slab"], batch["tokens"], batch["entries"]
        ):
            yield _TokenChunk(
                chunk_id.as_py(),
                unpack_columns(tokens.as_py())[0].astype(np.int32),
                *unpack_columns(entries.as_py()),
            )


def _shard_file_name(shard: int) -> str:
    return f"{shard:08d}.trie"


def _build_chunks(texts: DataFrame, folder: str) -> MaterializedFrame:
    """Tokenize texts into one row per chunk, with ``tokens`` indexing ``words``: the sorted hashes and their counts."""
    chunk_bytes = SLAB_TEXT_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", chunk_bytes):
            words = Words.of(batch["text"])
            boundary_tokens = np.tile([_END, _START], len(words.offsets))[1:]
            tokens = np.insert(
                words.hashes.view(np.int64),
                np.repeat(words.offsets, 2)[1:],
                boundary_tokens,
            )
            tokens, distinct_words = pd.factorize(tokens, sort=True)
            yield pa.record_batch(
                {
                    "doc_ids": list_array(batch["doc_id"], [0, len(batch)]),
                    "size": [len(tokens)],
                    "types": [len(distinct_words)],
                    "tokens": [pack_columns(tokens)],
                    "words": [pack_columns(distinct_words, np.bincount(tokens[:-1]))],
                }
            )

    chunks = texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA).withColumn(
        "slab", F.xxhash64(F.monotonically_increasing_id())
    )
    return observed(chunks, folder, types="sum(types)")


def _partition_word_counts(chunks: DataFrame, num_buckets: int) -> DataFrame:
    """Partition each chunk's words and counts into messages for ``num_buckets`` equal hash ranges."""
    route = Route.to(num_buckets)

    def route_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, packed in zip(batch["slab"], batch["words"]):
                words, counts = unpack_columns(packed.as_py())
                yield from route.send(
                    chunk_id.as_py(),
                    ((words >> 33) + 2**30) * num_buckets >> 31,
                    words,
                    counts,
                ).to_batches()

    return route.deliver(
        chunks.select("slab", "words").mapInArrow(route_word_counts, MESSAGE_SCHEMA)
    )


def _build_vocabulary(chunks: MaterializedFrame) -> DataFrame:
    """Return each ``word`` with its ``count`` and a 1-based ``id``. Frequent words get small IDs, which compress well."""
    num_buckets = compute_partition_count(
        chunks.frame.sparkSession, chunks.facts["types"], SHARD_ENTRIES
    )

    def aggregate_bucket(key: tuple, messages: pa.Table) -> pa.Table:
        _, words, counts = unpack_messages(messages)
        inverse, words = pd.factorize(words, sort=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        order = np.argsort(-counts, kind="stable")
        ids = np.arange(len(words)) * num_buckets + key[0].as_py() + 1
        return pa.table({"word": words[order], "id": ids, "count": counts[order]})

    by_bucket = _partition_word_counts(chunks.frame, num_buckets).groupBy("address")
    return by_bucket.applyInArrow(
        aggregate_bucket, "word BIGINT, id BIGINT, count BIGINT"
    )


def _encode_chunks(
    chunks: MaterializedFrame, vocabulary: DataFrame, vocabulary_size: int, folder: str
) -> MaterializedFrame:
    """Replace each chunk's words with their vocabulary ``entries``. Out-of-vocabulary words get all zeros."""
    num_buckets = compute_partition_count(
        vocabulary.sparkSession,
        (chunks.facts["types"] or 0) + vocabulary_size,
        SHARD_ENTRIES,
    )
    response_route = Route.to(chunks.rows)

    def look_up_words(
        key: tuple, messages: pa.Table, bucket_vocabulary: pa.Table
    ) -> pa.Table:
        chunk_ids, words, _ = (
            unpack_messages(messages) if len(messages) else np.empty((3, 0), np.int64)
        )
        indices = pd.Index(bucket_vocabulary["word"].to_numpy()).get_indexer(words)
        entries = (
            np.append(bucket_vocabulary[name].to_numpy(), 0)[indices]
            for name in ("id", "count", "backoff")
        )
        return response_route.send(key[0].as_py(), chunk_ids, *entries)

    def reindex_tokens(rows: pa.Table, messages: pa.Table) -> pa.Table:
        # A chunk's words are sorted by hash, and therefore by bucket. After this step they are sorted by ID.
        bucket, *entries = unpack_messages(messages)
        entries = np.stack(entries)[:, np.argsort(bucket, kind="stable")]
        order = np.argsort(entries[0], kind="stable")
        tokens = np.argsort(order)[unpack_columns(rows["tokens"][0].as_py())[0]]
        packed = {
            "tokens": [pack_columns(tokens)],
            "entries": [pack_columns(*entries[:, order])],
        }
        return pa.table({"slab": rows["slab"], "doc_ids": rows["doc_ids"], **packed})

    bucket_expr = (
        f"shiftright((shiftright(word, 33) + {2**30}) * {num_buckets}, 31) AS bucket"
    )
    requests = _partition_word_counts(chunks.frame, num_buckets).groupBy("address")
    responses = requests.cogroup(
        vocabulary.selectExpr("*", bucket_expr).groupBy("bucket")
    ).applyInArrow(look_up_words, MESSAGE_SCHEMA)
    grouped_chunks = chunks.frame.selectExpr(
        "slab AS slab", "doc_ids AS doc_ids", "tokens AS tokens"
    ).groupBy("slab")
    with create_scratch_folder(vocabulary.sparkSession) as scratch:
        # Materializing the responses frees their upstream shuffle data before the chunks are shuffled.
        cogrouped = grouped_chunks.cogroup(
            response_route.deliver(stored(responses, scratch)).groupBy("address")
        )
        return observed(cogrouped.applyInArrow(reindex_tokens, _ENCODED_SCHEMA), folder)


def _aggregate_trigram_counts(messages: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Sum counts incrementally as messages arrive and return the columns of the sorted, distinct trigrams."""
    table = [np.empty(0, np.int64)] * 5
    for merged_batch in rebatch_by_bytes(
        (batch.drop_null() for batch in messages), "payload", 6 << 20
    ):
        new_columns = unpack_messages(merged_batch)[1:]
        *columns, counts = (
            map(np.concatenate, zip(table, new_columns))
            if len(table[0])
            else new_columns
        )
        unique_indices, inverse = factorize_rows(*columns[:3])
        table = [
            *(column[unique_indices] for column in columns),
            np.bincount(inverse, counts).astype(np.int64),
        ]
    return table


def _levels(
    a: np.ndarray,
    b: np.ndarray,
    c: np.ndarray,
    a_count: np.ndarray,
    count: np.ndarray,
    discount: float,
) -> tuple[list[tuple[np.ndarray, ...]], pa.RecordBatch]:
    """Build the trie levels from sorted, distinct trigrams, along with each first word's successor counts."""

    def quantize(probability: np.ndarray) -> np.ndarray:
        return np.ceil(
            -np.log2(probability) * QUANTIZATION_STEPS_PER_BIT - _EPSILON
        ).astype(np.int64)

    bigram_starts = find_run_starts(a, b)
    bigram_ids = offsets_to_segment_ids(np.append(bigram_starts, len(a)))
    bigram_counts = np.bincount(bigram_ids, count)
    discounted_counts = np.bincount(bigram_ids, count - discount)
    alpha = quantize((count - discount) / bigram_counts[bigram_ids])
    trigram_level = (bigram_ids, c, np.maximum(alpha, 1))

    unigram_starts = find_run_starts(a[bigram_starts])
    unigram_ids = offsets_to_segment_ids(np.append(unigram_starts, len(bigram_starts)))
    alpha = quantize((bigram_counts - discount) / a_count[bigram_starts])
    bigram_level = (
        unigram_ids,
        b[bigram_starts],
        np.maximum(alpha, 1),
        quantize(1 - discounted_counts / bigram_counts),
    )
    words = a[bigram_starts][unigram_starts]
    total_counts = np.bincount(unigram_ids, bigram_counts).astype(np.int64)
    successor_stats = pa.record_batch(
        {"id": words, "followers": np.bincount(unigram_ids), "uses": total_counts}
    )
    return [(np.zeros_like(words), words), bigram_level, trigram_level], successor_stats
