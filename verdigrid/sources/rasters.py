"""Read GeoTIFF files into DataFrames, with one row per header or one row per band of each image patch.

Each input row holds either the file's ``content`` or its ``uri`` and ``length``, in which case tasks read
only the byte ranges they need. Content is decoded in the task that scans it and is never shuffled.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import product
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import AccumulatorParam
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from verdigrid.functions.arrow import Record, flat_map_records, derive_schema
from verdigrid.functions.sql import aliased_exprs, with_exprs
from verdigrid.sources.geotiff import GeoTiff, UnreadableGeoTiffError

_HEADER_FIELDS = {
    "cell_type": "STRING",
    "n_bands": "INT",
    "epsg": "INT",
    "xmin": "DOUBLE",
    "ymax": "DOUBLE",
    "cell_size": "DOUBLE",
    "n_cols": "INT",
    "n_rows": "INT",
}
_PATCH_SCHEMA = "band INT, block_x INT, block_y INT, col0 INT, row0 INT, cols INT, rows INT, cells BINARY"
_STRIPE_ROWS = 512

# Target number of bytes per decoding task for files that use range reads.
TASK_BYTES = 32 << 20

# Sets of files are represented by their path hashes, which caps each set at about a million entries.
_PATH_HASH_EXPR = f"pmod(hash(file_path), {1 << 20})"


class CorruptFileTracker:
    """Tracks which of ``files`` had corrupt blocks during decoding, using an accumulator of path hashes."""

    def __init__(self, files: DataFrame) -> None:
        self._files = files
        self.marks = files.sparkSession.sparkContext.accumulator(
            set(), _SetAccumulatorParam()
        )

    def report(self, *columns: str) -> DataFrame:
        """Return ``columns`` and a ``reason`` for each corrupt file, re-reading only files with a recorded hash.

        Call this after an action has evaluated the decoded patches.
        """
        if not self.marks.value:
            return self._files.selectExpr(*columns, "'' AS reason").limit(0)

        def check_for_corruption(file: Record) -> Iterator[Record]:
            with _opened(file.pop("content"), file.pop("uri")) as content:
                try:
                    image = GeoTiff(content)
                except UnreadableGeoTiffError:
                    return
                if any(image.damaged for _ in image.stripes(_STRIPE_ROWS)):
                    yield file | {"reason": "corrupt_blocks"}

        candidates_df = self._files.where(
            f"{_PATH_HASH_EXPR} IN ({', '.join(map(str, self.marks.value))})"
        )
        schema = derive_schema(candidates_df, columns, "reason STRING")
        return flat_map_records(
            _with_uri(candidates_df).select(*columns, "content", "uri"),
            check_for_corruption,
            schema,
        )


def read_raster_header(files: DataFrame, condition: str = "true") -> Column:
    """Return a struct column with the dimensions, cell type and georeference of files matching ``condition``.

    For an unreadable file, the ``problem`` field holds the error message instead.
    """
    schema = StructType.fromDDL(
        ", ".join([*map(" ".join, _HEADER_FIELDS.items()), "problem STRING"])
    )
    arrow_type = to_arrow_type(schema)

    def parse_header(data: pa.Scalar, uri: str | None) -> Record | None:
        if not data.is_valid and uri is None:
            return None
        with _opened(data.as_buffer(), uri) as content:
            try:
                image = GeoTiff(content)
            except UnreadableGeoTiffError as error:
                return {"problem": str(error)}
        return {name: getattr(image, name) for name in _HEADER_FIELDS}

    def parse_headers(contents: pa.Array, uris: pa.Array) -> pa.Array:
        return pa.array(map(parse_header, contents, uris.to_pylist()), arrow_type)

    input_exprs = ("content", "uri" if "uri" in files.columns else "string(NULL)")
    # Mark the UDF as nondeterministic so that Catalyst doesn't re-read a file for each filter on the result.
    return F.arrow_udf(parse_headers, schema).asNondeterministic()(
        *(F.expr(f"IF({condition}, {expr}, NULL)") for expr in input_exprs)
    )


def prefilter_files(files: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Keep files whose ``file_path`` is in ``paths_df``, using a broadcast semi-join on the path hash.

    Hash collisions may let extra files through. ``files`` is never shuffled, regardless of the number of paths.
    """
    path_hashes_df = F.broadcast(
        paths_df.selectExpr(f"{_PATH_HASH_EXPR} AS mark").distinct()
    )
    return files.join(path_hashes_df, F.expr(f"{_PATH_HASH_EXPR} = mark"), "left_semi")


def decode_pieces(
    files: DataFrame,
    kept: Sequence[str],
    side: int,
    border: int = 0,
    max_bands: int | None = None,
    damage: CorruptFileTracker | None = None,
) -> DataFrame:
    """Decode files into packed patches for ``side`` x ``side`` blocks plus a ``border``, one row per band.

    The ``kept`` columns are passed through. If they include ``as_stored`` and it is true, the file's no-data
    value is not converted to NaN. Unreadable files are skipped. Corrupt blocks become no-data and are recorded
    in ``damage``. Each task holds only one stripe of a file's cells in memory at a time.
    """
    corrupt_hashes = damage and damage.marks

    def iter_block_ranges(
        start: int, stop: int, size: int
    ) -> Iterator[tuple[int, int, int]]:
        for block in range(
            max((start - border) // side, 0), (min(stop + border, size) - 1) // side + 1
        ):
            yield block, max(start, block * side - border), min(
                stop, (block + 1) * side + border
            )

    def split_into_patches(file: Record, image: GeoTiff) -> Iterator[Record]:
        for start_row, stripe in image.stripes(side, file["part"], file["parts"]):
            row_ranges = iter_block_ranges(
                start_row, start_row + len(stripe), image.n_rows
            )
            col_ranges = iter_block_ranges(0, image.n_cols, image.n_cols)
            for (y, row0, row1), (x, col0, col1), band in product(
                row_ranges, col_ranges, range(image.n_bands)[:max_bands]
            ):
                window = {
                    "col0": col0 - x * side,
                    "row0": row0 - y * side,
                    "cols": col1 - col0,
                    "rows": row1 - row0,
                }
                cells = stripe[row0 - start_row : row1 - start_row, col0:col1, band]
                cells = cells.copy() if file.get("as_stored") else image.values(cells)
                yield {
                    **file,
                    **window,
                    "band": band,
                    "block_x": x,
                    "block_y": y,
                    "cells": cells,
                }

    def decode_file(file: Record) -> Iterator[Record]:
        with _opened(file.pop("content"), file.pop("uri")) as content:
            try:
                image = GeoTiff(content)
            except UnreadableGeoTiffError:
                return
            yield from split_into_patches(file, image)
        if image.damaged and corrupt_hashes:
            corrupt_hashes.add({file["mark"]})

    parts_df = _split_into_parts(
        with_exprs(files, mark=_PATH_HASH_EXPR), [*kept, "mark"]
    )
    return flat_map_records(
        parts_df, decode_file, derive_schema(files, kept, _PATCH_SCHEMA)
    )


def join_patches_to_rasters(
    patches_df: DataFrame, rasters_df: DataFrame, join_keys: Sequence[str], side: int
) -> DataFrame:
    """Inner join patches to their rasters on ``join_keys`` and block coordinates.

    Joining by block lets a downstream aggregation on ``join_keys`` and block reuse the same shuffle.
    """
    blocks_df = with_exprs(
        rasters_df, block_x=f"explode(sequence(0, int((n_cols - 1) div {side})))"
    )
    blocks_df = with_exprs(
        blocks_df, block_y=f"explode(sequence(0, int((n_rows - 1) div {side})))"
    )
    return patches_df.join(blocks_df.hint("merge"), [*join_keys, "block_x", "block_y"])


def pivot_bands(
    patches_df: DataFrame, bands: Sequence[str], number: str = "band"
) -> DataFrame:
    """Move ``cells`` into the ``bands`` column selected by the zero-based index expression ``number``."""
    band_exprs = {
        band: f"IF({number} = {index}, cells, NULL)" for index, band in enumerate(bands)
    }
    return with_exprs(patches_df, **band_exprs).drop("band", "cells")


def build_raster_inventory(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the georeference and summary statistics for each band of each file.

    A file that is unreadable or has a corrupt block produces a single row with band -1 and null values.
    """

    def compute_stripe_stats(file: Record) -> Iterator[Record]:
        with _opened(file.pop("content"), file.pop("uri")) as content:
            try:
                image = GeoTiff(content)
            except UnreadableGeoTiffError:
                yield file | dict.fromkeys(
                    [*_HEADER_FIELDS, "n", "low", "high", "sum"]
                ) | {"band": -1, "damaged": True}
                return
            header = file | {name: getattr(image, name) for name in _HEADER_FIELDS}
            for _, stripe in image.stripes(_STRIPE_ROWS, file["part"], file["parts"]):
                header["damaged"] = image.damaged
                for band in range(image.n_bands):
                    values = image.values(stripe[..., band])
                    values = values[~np.isnan(values)].astype(float)
                    min_value, max_value = (
                        (values.min(), values.max()) if values.size else (None, None)
                    )
                    yield header | {
                        "band": band,
                        "n": values.size,
                        "low": min_value,
                        "high": max_value,
                        "sum": values.sum(),
                    }

    stats_ddl = ", ".join(
        [
            *map(" ".join, _HEADER_FIELDS.items()),
            "band INT, n BIGINT, low DOUBLE, high DOUBLE, sum DOUBLE",
        ]
    )
    schema = derive_schema(files, keys, f"{stats_ddl}, damaged BOOLEAN")
    stripe_stats_df = flat_map_records(
        _split_into_parts(files, keys), compute_stripe_stats, schema
    )
    stripe_stats_df = with_exprs(
        stripe_stats_df,
        ymin="ymax - n_rows * cell_size",
        xmax="xmin + n_cols * cell_size",
    )
    metadata_columns = (
        "cell_type",
        "epsg",
        "n_cols",
        "n_rows",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
    )
    agg_exprs = {
        "cells": "sum(n)",
        "value_min": "min(low)",
        "value_max": "max(high)",
        "value_mean": "try_divide(sum(sum), sum(n))",
    }
    band_stats_df = stripe_stats_df.groupBy(*keys, "band", *metadata_columns).agg(
        *aliased_exprs(**agg_exprs, damaged="bool_or(damaged)")
    )
    # A block contains every band, so corruption affects them all and the first band can represent the file.
    null_if_corrupt_exprs = {
        name: f"IF(damaged, NULL, {name})" for name in (*metadata_columns, *agg_exprs)
    }
    return band_stats_df.where("band <= 0 OR NOT damaged").select(
        *keys, *aliased_exprs(band="IF(damaged, -1, band)", **null_if_corrupt_exprs)
    )


def _with_uri(files: DataFrame) -> DataFrame:
    return files if "uri" in files.columns else with_exprs(files, uri="string(NULL)")


def _split_into_parts(files: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Return one row per file ``part`` to decode. Rows read by URI are repartitioned evenly across tasks."""
    inline_df = (
        _with_uri(files)
        .where("uri IS NULL")
        .selectExpr(*kept, "content", "uri", "0 AS part", "1 AS parts")
    )
    if "uri" not in files.columns:
        return inline_df
    uri_only_df = files.where("uri IS NOT NULL").selectExpr(*kept, "uri", "length")
    total_bytes = uri_only_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = max(
        total_bytes // TASK_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    parts_df = with_exprs(uri_only_df, parts=f"int(ceil(length / {TASK_BYTES}))").drop(
        "length"
    )
    parts_df = with_exprs(parts_df, part="explode(sequence(0, parts - 1))").repartition(
        num_partitions, "uri", "part"
    )
    return inline_df.unionByName(parts_df, allowMissingColumns=True)


@contextmanager
def _opened(content: bytes | None, uri: str | None) -> Iterator[Sequence[int]]:
    if uri is None:
        yield memoryview(content or b"")
    else:
        filesystem, path = fs.FileSystem.from_uri(quote(uri, safe="%:/@"))
        with filesystem.open_input_file(path) as file:
            yield _BufferedRangeReader(file)


class _BufferedRangeReader:
    """Sliceable view of an open file, with a read-ahead buffer because most reads are sequential."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        buffer_end = self._start + len(self._held)
        if start < self._start or stop > buffer_end:
            read_ahead_bytes = (
                min(2 * len(self._held), 4 << 20)
                if self._start <= start <= buffer_end
                else 0
            )
            self._start, self._held = start, self._file.read_at(
                max(stop - start, read_ahead_bytes, 4096), start
            )
        return self._held[start - self._start : stop - self._start]


class _SetAccumulatorParam(AccumulatorParam):
    """Merges sets by union, so updates are idempotent if a task is rerun."""

    def zero(self, value: set) -> set:
        return set()

    def addInPlace(self, value1: set, value2: set) -> set:
        value1 |= value2
        return value1
