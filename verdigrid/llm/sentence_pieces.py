"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.arrow import derive_schema
from verdigrid.llm.batches import rebatch_by_bytes
from verdigrid.llm.frames import text_or_empty, unpack_columns
from verdigrid.llm.kernels.merge_agenda import PieceModel

_WORD_START = "\u2581"
_PROBE_TEXT = "  Unmistakably international ﬁle, Ärger\tand 12 漢字 🙂\n"


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. It must be a BPE model with byte fallback and no normalisation."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=str(path))
    special_token_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    pieces = {
        processor.id_to_piece(piece_id).replace(_WORD_START, " "): (
            piece_id,
            processor.get_score(piece_id),
        )
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_token_checks)
    }
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    model = PieceModel.of(pieces, byte_ids, len(processor))
    probe_ids = model.encode(pa.array([_PROBE_TEXT]), pa.array([0]).to_numpy(), 0)
    if not all(map(processor.is_byte, byte_ids)) or probe_ids[
        0
    ].as_py() != processor.encode(_PROBE_TEXT):
        raise ValueError(
            f"{path} is not a merge-type model with byte fallback that leaves text as it is"
        )
    # Return a copy without the lookup tables cached during validation; tasks build their own.
    return PieceModel(
        model.spelling,
        model.characters,
        model.byte_ids,
        model.pairs,
        model.merged,
        model.rank,
    )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with token ``ids`` and a ``lossless`` flag for whether they decode to the original.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, the row's
    ``key_columns``, the position and the piece. Output is therefore deterministic across reruns and task
    retries, rows with the same key and text get the same ids, and a different seed gives different
    segmentations. Without dropout the ids match SentencePiece, except that a literal U+2581 is encoded
    as bytes so that it doesn't decode to a space. Null and empty texts produce no ids. Other columns are
    preserved unless their names collide with the output columns. Texts may be of any length, and empty
    input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    passthrough_columns = [
        F.col(f"`{name}`") for name in documents.columns if name != text_column
    ]
    packed_df = documents.select(
        F.struct(*passthrough_columns or [F.lit(True).alias("lossless")]).alias("row"),
        F.xxhash64(F.lit(seed), *key_columns).alias("key"),
        text_or_empty(text_column).alias("text"),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 1 << 19):
            ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
            lossless = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"row": batch["row"], "ids": ids, "lossless": lossless}
            )

    encoded_df = packed_df.mapInArrow(
        encode_partition,
        derive_schema(packed_df, ["row"], "ids ARRAY<INT>, lossless BOOLEAN"),
    )
    return unpack_columns(encoded_df, ids=F.col("ids"), lossless=F.col("lossless"))


def decode_pieces(
    encoded: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Decode ids into ``text``, added or replaced. Null arrays give empty text; null, control and invalid ids are skipped."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.decode(ids[start : start + 256])
                for start in range(0, len(ids) + 1, 256)
            ]
        )

    return encoded.withColumn("text", decode(F.col(ids_column).cast("array<bigint>")))
