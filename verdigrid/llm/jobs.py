"""Jobs that run the corpus operators on whole tables. Each takes a SparkSession and a directory of Parquet tables."""

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.llm.boilerplate import (
    MAX_RATIO,
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from verdigrid.llm.collocations import collocations, count_phrases
from verdigrid.llm.decontamination import (
    detect_contamination,
    remove_benchmark_passages,
)
from verdigrid.llm.fill_in_middle import Unit, fill_in_middle, restore_text
from verdigrid.llm.fingerprints import fingerprints
from verdigrid.llm.kernels.boosted_trees import BoostedTrees
from verdigrid.llm.language_model import LanguageModel
from verdigrid.llm.mixing import build_cyclic_weights, mix_sources
from verdigrid.llm.near_duplicates import near_duplicate_classes
from verdigrid.llm.neighbours import GraphIndex
from verdigrid.llm.phrase_index import PhraseIndex
from verdigrid.llm.quality import fit_quality_model, score_quality
from verdigrid.llm.repeated_passages import remove_repeated_passages
from verdigrid.llm.sentence_pieces import encode_pieces, load_piece_model
from verdigrid.llm.staging import stored, materialize_to_parquet
from verdigrid.llm.token_files import read_token_files, write_token_files
from verdigrid.storage.scratch import resolve_output_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` relative to ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), filename)


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of ``num_folds``. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def train_quality_model(spark: SparkSession, source: str) -> BoostedTrees:
    """Train the quality classifier on an 80% split of the labelled documents."""
    train_labels = read_table(spark, source, "labels").where(~held_out(5))
    return fit_quality_model(read_table(spark, source, "documents"), train_labels)


def repeated_passages(
    spark: SparkSession, source: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, min_bytes).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def near_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, source, "documents"), threshold)


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product of each embedding whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, source, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % query_step == 0), k
    )


def quality_scores(
    spark: SparkSession, source: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality. ``held_out`` rows are excluded from training and serve as the test set."""
    scored = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_segmentations(
    spark: SparkSession,
    source: str,
    dropout: float = 0.1,
    seed: int = 0,
    model_file: str = PIECE_MODEL,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE-dropout, and report whether they decode losslessly."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    encoded = encode_pieces(
        documents, load_piece_model(resolve_tokenizer_path(model_file)), dropout, seed
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "lossless", "ids"
    )


def page_content(
    spark: SparkSession, source: str, max_ratio: float = MAX_RATIO
) -> DataFrame:
    """Extract the visible text of each web page and remove boilerplate lines repeated across its host."""
    pages = read_table(spark, source, "pages").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return remove_boilerplate(
        stored(pages), max_ratio, site_column="host", id_column="page_id"
    )


def document_fingerprints(
    spark: SparkSession, source: str, samples: int = 64
) -> DataFrame:
    """Compute each document's weighted MinHash fingerprint. The fraction of matching samples estimates similarity."""
    return fingerprints(
        read_table(spark, source, "documents")
        .select("doc_id", "text")
        .repartition("doc_id"),
        samples,
    )


def source_mix(
    spark: SparkSession, source: str, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, source, "documents")
    mix = mix_sources(
        documents,
        build_cyclic_weights(documents, SOURCE_WEIGHTS),
        max_epochs=max_epochs,
        seed=seed,
    )
    return mix.usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str = WORD_TOKENIZER,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's location and checksum."""
    output_dir = resolve_output_folder(spark, output)
    write_token_files(
        read_table(spark, source, "documents"),
        output_dir,
        resolve_tokenizer_path(tokenizer_file),
        end_id,
    )
    return read_token_files(spark, output_dir, zlib.crc32, "ids_crc32 BIGINT")


def language_model_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on the 90% that are not ``held_out``."""
    documents = read_table(spark, source, "documents")
    model = LanguageModel.fit(documents.where(~held_out(10)), output)
    return model.score(documents).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def ranked_collocations(
    spark: SparkSession,
    source: str,
    max_words: int = 5,
    min_count: int = 100,
    places: int = 2000,
) -> DataFrame:
    """Return the top-scoring collocations per language, with the counts used to score them."""
    return collocations(
        count_phrases(read_table(spark, source, "documents"), max_words, min_count),
        places,
    )


def infilling_examples(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rate_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: Unit = "token",
) -> DataFrame:
    """Apply fill-in-the-middle to each document and return its split, with digests of the transformed and restored text.

    If ``output`` is set, the transformed texts are written there.
    """
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    examples = fill_in_middle(documents, rate_percent, suffix_first_percent, seed, unit)
    return (materialize_to_parquet(examples, output) if output else examples).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def benchmark_overlap(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window_words: int = 10,
    slack: int = 0,
) -> DataFrame:
    """Report each document's contaminated word count and matching items. The corpus index is saved to ``output`` if set."""
    index = PhraseIndex.build(read_table(spark, source, "documents"), output)
    return detect_contamination(
        index, read_table(spark, source, "benchmark"), window_words, slack
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def decontaminated_documents(
    spark: SparkSession, source: str, window_words: int = 10, slack: int = 0
) -> DataFrame:
    """Return all documents with benchmark passages removed, along with the removed word count and matching item ids."""
    documents, benchmark = (
        read_table(spark, source, table_name)
        for table_name in ("documents", "benchmark")
    )
    cleaned = remove_benchmark_passages(documents, benchmark, window_words, slack)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


JOBS = {
    job.__name__: job
    for job in (
        repeated_passages,
        near_duplicates,
        nearest_neighbours,
        quality_scores,
        piece_segmentations,
        page_content,
        document_fingerprints,
        source_mix,
        token_files,
        language_model_scores,
        ranked_collocations,
        infilling_examples,
        benchmark_overlap,
        decontaminated_documents,
    )
}
