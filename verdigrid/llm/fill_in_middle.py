"""The fill-in-the-middle (FIM) transformation of training texts (Bavarian et al. 2022) and its inverse.

Spark derives the split points and the format from a hash of the id. Each task then processes whole Arrow
batches: texts are split into units, the flattened units are assigned to the prefix, middle or suffix by
position, and each segment is concatenated again. No shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.arrow import derive_schema
from verdigrid.llm.batches import rebatch_by_bytes
from verdigrid.llm.frames import text_or_empty, unpack_columns
from verdigrid.llm.kernels.arrays import binary_array, list_array
from verdigrid.llm.kernels.words import flatten_to_bytes

Unit = Literal["token", "character", "line"]

_RESULT_COLUMN_TYPES = {
    "n": "BIGINT",
    "form": "STRING",
    "prefix_chars": "BIGINT",
    "middle_chars": "BIGINT",
    "output": "STRING",
}
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Sentinels:
    """The tokens preceding the three segments. They must not contain or overlap each other, or parsing is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = any(a in b for a, b in permutations(tokens, 2))
        if has_nested or any(
            b.startswith(a[offset:])
            for a, b in product(tokens, tokens)
            for offset in range(1, len(a))
        ):
            raise ValueError(
                f"The sentinels {tokens} must not lie in or overlap one another or themselves"
            )


def fill_in_middle(
    documents: DataFrame,
    rate_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: Unit = "token",
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's text with a FIM ``output`` whose ``form`` is 'psm', 'spm' or 'plain' (unchanged).

    A text has ``n`` units; a token is a run of ASCII letters or any other single code point. The text is split at
    two unit boundaries into prefix, middle and suffix, any of which may be empty. 'psm' emits prefix, suffix and
    middle, each preceded by its sentinel, and 'spm' puts the suffix first. ``prefix_chars`` and ``middle_chars``
    count code points, and are null for plain rows.

    ``rate_percent`` percent of rows are transformed, and ``suffix_first_percent`` percent of those use 'spm'. All
    randomness comes from the SHA-256 of ``seed:id``, so results are deterministic across reruns and duplicate
    rows; a null id is hashed as an empty string. Null and empty texts produce an empty plain output, and texts
    that contain a sentinel stay plain. Texts may be of any length. Other columns are preserved unless they share
    a name with an output column, and empty input returns no rows.
    """
    if unit not in _UNIT_STARTS:
        raise ValueError(f"unit must be one of {list(_UNIT_STARTS)}, not {unit!r}")
    passthrough_columns = [
        F.col(f"`{name}`") for name in documents.columns if name != text_column
    ]
    packed = documents.select(
        F.struct(*passthrough_columns or [F.lit(0).alias("n")]).alias("row"),
        F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(id_column)), 256).alias(
            "digest"
        ),
        text_or_empty(text_column).alias("text"),
    )
    first_split_hash, second_split_hash, rate_hash, form_hash = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in range(1, 32, 8)
    )
    is_plain = (F.col("text") == "") | (rate_hash % 100 >= rate_percent)
    for sentinel in astuple(sentinels):
        is_plain |= F.col("text").contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(form_hash % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    fim_inputs = packed.select(
        "row",
        "text",
        first_split_hash.alias("first"),
        second_split_hash.alias("second"),
        form.alias("form"),
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _apply_fim_to_batch(batch, unit, sentinels)
            for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES)
        )

    transformed = fim_inputs.mapInArrow(
        transform_batches,
        derive_schema(
            packed, ["row"], ", ".join(map(" ".join, _RESULT_COLUMN_TYPES.items()))
        ),
    )
    return unpack_columns(
        transformed, **{name: F.col(name) for name in _RESULT_COLUMN_TYPES}
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by :func:`fill_in_middle`."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(output, start_sentinel, -1), end_sentinel, 1
        )

    middle = F.substring_index(output, sentinels.middle, -1)
    psm = F.concat(
        extract_between(sentinels.prefix, sentinels.suffix),
        middle,
        extract_between(sentinels.suffix, sentinels.middle),
    )
    spm = F.concat(
        extract_between(sentinels.prefix, sentinels.middle),
        middle,
        extract_between(sentinels.suffix, sentinels.prefix),
    )
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def _apply_fim_to_batch(
    batch: pa.RecordBatch, unit: Unit, sentinels: Sentinels
) -> pa.RecordBatch:
    unit_lists = _split_into_units(batch["text"], unit)
    num_units = pc.list_value_length(unit_lists).cast(pa.int64())
    split_points = [
        _remainder(batch[hash_column], pc.add(num_units, 1))
        for hash_column in ("first", "second")
    ]
    middle_start = pc.min_element_wise(*split_points)
    middle_end = pc.max_element_wise(*split_points)

    units = pc.list_flatten(unit_lists)
    row_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        pa.array(np.arange(len(units))), unit_lists.offsets.take(row_indices)
    )
    in_prefix = pc.less(positions, middle_start.take(row_indices))
    in_suffix = pc.greater_equal(positions, middle_end.take(row_indices))
    prefix = _concat_units(units.filter(in_prefix), middle_start)
    middle = _concat_units(
        units.filter(pc.invert(pc.or_(in_prefix, in_suffix))),
        pc.subtract(middle_end, middle_start),
    )
    suffix = _concat_units(units.filter(in_suffix), pc.subtract(num_units, middle_end))

    prefix_parts = (sentinels.prefix, prefix)
    suffix_parts = (sentinels.suffix, suffix)
    middle_parts = (sentinels.middle, middle)
    psm, spm = (
        pc.binary_join_element_wise(*a, *b, *middle_parts, "")
        for a, b in ((prefix_parts, suffix_parts), (suffix_parts, prefix_parts))
    )
    is_plain = pc.equal(batch["form"], "plain")
    return pa.record_batch(
        {
            "row": batch["row"],
            "n": num_units,
            "form": batch["form"],
            "prefix_chars": pc.if_else(
                is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
            ),
            "middle_chars": pc.if_else(
                is_plain, None, pc.utf8_length(middle).cast(pa.int64())
            ),
            "output": pc.if_else(
                is_plain,
                batch["text"],
                pc.if_else(pc.equal(batch["form"], "spm"), spm, psm),
            ),
        }
    )


def _split_into_units(texts: pa.Array, unit: Unit) -> pa.ListArray:
    """Split each text into a list of units, all backed by a single buffer."""
    data, text_offsets = flatten_to_bytes(texts)
    is_unit_start = np.append(_UNIT_STARTS[unit](data), True)
    is_unit_start[text_offsets] = True
    unit_offsets = np.flatnonzero(is_unit_start)
    return list_array(
        binary_array(data, unit_offsets).view(pa.string()),
        np.searchsorted(unit_offsets, text_offsets),
    )


def _concat_units(units: pa.Array, counts: pa.Array) -> pa.Array:
    """Concatenate consecutive ``units`` into one string per group, with group sizes given by ``counts``."""
    offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(counts)]).cast(
        pa.int32()
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), "")


def _remainder(values: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _token_starts(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return _character_starts(data) & ~(is_letter & np.roll(is_letter, 1))


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


_UNIT_STARTS = {
    "token": _token_starts,
    "character": _character_starts,
    "line": _line_starts,
}
