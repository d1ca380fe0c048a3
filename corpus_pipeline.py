"""Pipeline from raw documents to training token IDs: filter, clean, deduplicate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.llm import jobs
from verdigrid.llm.boilerplate import remove_boilerplate
from verdigrid.llm.frames import unpack_columns, with_file_row_number, pack_columns
from verdigrid.llm.mixing import build_cyclic_weights, mix_sources
from verdigrid.llm.near_duplicates import drop_near_duplicates
from verdigrid.llm.quality import filter_by_quality
from verdigrid.llm.sentence_pieces import encode_pieces, load_piece_model
from verdigrid.llm.staging import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows are all kept or all
    dropped. Extra columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return filter_by_quality(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.MIN_QUALITY
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many distinct texts from the same source, and recompute ``n_chars``.

    All rows are kept, and null text stays null. Duplicate texts and rows count once, so duplication alone never
    makes a line boilerplate. Extra columns pass through unchanged regardless of name, and empty input produces
    empty output.
    """
    cleaned_df = remove_boilerplate(_pack_passthrough_columns(docs))
    return unpack_columns(
        cleaned_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Texts are compared without truncation. Documents with no words or no ID are kept, and duplicate rows are reduced
    to one. Extra columns pass through unchanged regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to match the cyclic weights 5, 2, 1, and sort by position in the mix.

    Documents are never truncated, and those with no words are dropped. Null is treated as its own source, and
    duplicate rows count separately. Extra columns pass through unchanged regardless of name, and empty input
    produces empty output.
    """
    mixed = mix_sources(
        _pack_passthrough_columns(docs), build_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )
    return unpack_columns(
        stored(mixed.documents).orderBy("position"), text=F.col("text")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign its ``position`` from the order in which the documents were stored.

    Each copy of a document is segmented independently. Texts are encoded without truncation, and null or empty texts
    yield no token IDs. Extra columns are dropped regardless of name, and empty input produces empty output.
    """
    texts_df = with_file_row_number(docs).select("doc_id", "source", "position", "text")
    model = load_piece_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    encoded_df = encode_pieces(texts_df, model, key_columns=["doc_id", "position"])
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "position",
        "bigint(size(ids)) AS n_tokens",
        "lossless",
        "ids",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", deduplicate),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and pack the rest into a struct so operator output can't overwrite them."""
    packed_df = pack_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
