"""Codec for the GeoTIFF subset used by imagery archives: classic TIFF, pixel-interleaved, uncompressed or Deflate."""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from verdigrid.functions.geodesy import EPSG_WGS84, is_supported_epsg

# Tag IDs, field types and GeoKeys from the TIFF 6.0 and GeoTIFF 1.0 specifications.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_STRIP_OFFSETS = 273
_BANDS = 277
_STRIP_ROWS = 278
_STRIP_SIZES = 279
_PLANAR = 284
_PREDICTOR = 317
_TILE_COLS = 322
_TILE_ROWS = 323
_TILE_OFFSETS = 324
_TILE_SIZES = 325
_SAMPLE_FORMAT = 339
_CELL_SIZE = 33550
_TIE_POINT = 33922
_GEO_KEYS = 34735
_NO_DATA = 42113
_PHOTOMETRIC, _EXTRA_SAMPLES = 262, 338
_SHORT, _LONG, _DOUBLE = 3, 4, 12
_FIELD_TYPES = dict(
    enumerate(
        ("u1", "u1", "u2", "u4", "u8", "i1", "u1", "i2", "i4", "i8", "f4", "f8"), 1
    )
)
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_PLAIN, _DEFLATE = 1, (8, 32946)
_MODEL_TYPE = 1024
_RASTER_TYPE = 1025
_GEOGRAPHIC_CRS = 2048
_PROJECTED_CRS = 3072


class UnreadableGeoTiffError(ValueError):
    """Raised when a GeoTIFF is truncated, malformed or in an unsupported format."""


class GeoTiff:
    """GeoTIFF reader that parses the header up front and decodes cells lazily, one stripe at a time.

    ``content`` is any object that supports ``len()`` and returns bytes when sliced.
    """

    def __init__(self, content: Sequence[int]) -> None:
        self._content = content
        self.damaged = False
        byte_order = _BYTE_ORDERS.get(bytes(content[:4]))
        if byte_order is None:
            raise UnreadableGeoTiffError("not a classic TIFF")
        try:
            tags = _read_tags(self._content, byte_order)
        except (struct.error, ValueError) as error:
            raise UnreadableGeoTiffError("the directory is cut short") from error
        try:
            self._read_blocks(tags, byte_order)
            self._read_georeference(tags)
        except (LookupError, TypeError, ValueError, ZeroDivisionError) as error:
            raise (
                error
                if isinstance(error, UnreadableGeoTiffError)
                else UnreadableGeoTiffError(f"a tag is missing or malformed: {error}")
            )

    def stripes(
        self, min_rows: int, part_index: int = 0, num_parts: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield block-aligned ``(start_row, cells)`` stripes for one of the image's ``num_parts`` parts.

        Cells have shape (rows, columns, bands) and dtype float32, which represents every supported type exactly.
        A corrupt block is filled with NaN and marks the image as ``damaged``.
        """
        stripe_height = -(-min_rows // self._block_rows) * self._block_rows
        start_rows = range(0, self.n_rows, stripe_height)
        for start_row in start_rows[
            len(start_rows)
            * part_index
            // num_parts : len(start_rows)
            * (part_index + 1)
            // num_parts
        ]:
            stripe = np.empty(
                (
                    min(stripe_height, self.n_rows - start_row),
                    self.n_cols,
                    self.n_bands,
                ),
                np.float32,
            )
            for row in range(0, len(stripe), self._block_rows):
                for block_x, col in enumerate(range(0, self.n_cols, self._block_cols)):
                    target = stripe[
                        row : row + self._block_rows, col : col + self._block_cols
                    ]
                    block = self._block(
                        (start_row + row) // self._block_rows * self._blocks_across
                        + block_x,
                        len(target),
                    )
                    target[...] = block[:, : target.shape[1]]
            yield start_row, stripe

    def values(self, cells: np.ndarray) -> np.ndarray:
        """Return ``cells`` with the no-data value replaced by NaN."""
        return np.where(cells == self._no_data, np.nan, cells)

    def _read_blocks(self, tags: dict[int, list], byte_order: str) -> None:
        def get_tag(tag: int, default: int) -> int:
            return tags.get(tag, [default])[0]

        self.n_cols, self.n_rows, self.n_bands = (
            tags[_WIDTH][0],
            tags[_HEIGHT][0],
            get_tag(_BANDS, 1),
        )
        self._stored_type = np.dtype(
            f"{byte_order}{_SAMPLE_KINDS[get_tag(_SAMPLE_FORMAT, 1)]}{tags[_BITS][0] // 8}"
        )
        self.cell_type = self._stored_type.name
        self._deflated, self._differenced = (
            get_tag(_COMPRESSION, _PLAIN) in _DEFLATE,
            get_tag(_PREDICTOR, 1) == 2,
        )
        if self.cell_type not in ("uint8", "int8", "uint16", "int16", "float32"):
            raise UnreadableGeoTiffError(
                f"cells of type {self.cell_type} aren't supported"
            )
        if not (self._deflated or get_tag(_COMPRESSION, _PLAIN) == _PLAIN):
            raise UnreadableGeoTiffError("only plain and deflated blocks are supported")
        if (
            get_tag(_PREDICTOR, 1) > (1 if self.cell_type == "float32" else 2)
            or get_tag(_PLANAR, 1) > 1 < self.n_bands
        ):
            raise UnreadableGeoTiffError(
                "floating-point predictors and separate band planes aren't supported"
            )
        is_tiled = _TILE_OFFSETS in tags
        self._block_cols = tags[_TILE_COLS][0] if is_tiled else self.n_cols
        self._block_rows = (
            tags[_TILE_ROWS][0]
            if is_tiled
            else min(get_tag(_STRIP_ROWS, self.n_rows), self.n_rows)
        )
        self._blocks_across = -(-self.n_cols // self._block_cols)
        offsets_tag, sizes_tag = (
            (_TILE_OFFSETS, _TILE_SIZES) if is_tiled else (_STRIP_OFFSETS, _STRIP_SIZES)
        )
        self._blocks = [
            slice(start, start + size)
            for start, size in zip(tags[offsets_tag], tags[sizes_tag])
        ]
        has_all_blocks = len(self._blocks) >= self._blocks_across * -(
            -self.n_rows // self._block_rows
        )
        if not has_all_blocks or any(
            block.stop > len(self._content) for block in self._blocks
        ):
            raise UnreadableGeoTiffError("the cells are cut short")

    def _read_georeference(self, tags: dict[int, list]) -> None:
        col, row, _, x, y = tags[_TIE_POINT][:5]
        self.cell_size = tags[_CELL_SIZE][0]
        self.xmin, self.ymax = x - col * self.cell_size, y + row * self.cell_size
        geo_keys = dict(zip(tags[_GEO_KEYS][4::4], tags[_GEO_KEYS][7::4]))
        self.epsg = geo_keys.get(_PROJECTED_CRS) or geo_keys[_GEOGRAPHIC_CRS]
        if not is_supported_epsg(self.epsg):
            raise UnreadableGeoTiffError(f"EPSG:{self.epsg} isn't supported")
        if not abs(tags[_CELL_SIZE][1] - self.cell_size) < 1e-9 * self.cell_size:
            raise UnreadableGeoTiffError("only square cells are supported")
        with np.errstate(over="ignore"):
            self._no_data = np.float32(
                bytes(tags.get(_NO_DATA, [])).strip(b"\0 ") or "nan"
            )

    def _block(self, block_index: int, rows: int) -> np.ndarray:
        raw_bytes = self._content[self._blocks[block_index]]
        try:
            decompressed = zlib.decompress(raw_bytes) if self._deflated else raw_bytes
            block = np.frombuffer(
                decompressed, self._stored_type, rows * self._block_cols * self.n_bands
            )
        except (zlib.error, ValueError):
            self.damaged = True
            return np.full((rows, self._block_cols, self.n_bands), np.nan, np.float32)
        block = block.reshape(rows, self._block_cols, self.n_bands)
        return (
            block.cumsum(axis=1, dtype=self.cell_type) if self._differenced else block
        )


def _read_tags(content: Sequence[int], byte_order: str) -> dict[int, list]:
    (ifd_offset,) = struct.unpack(f"{byte_order}I", content[4:8])
    (num_entries,) = struct.unpack(
        f"{byte_order}H", content[ifd_offset : ifd_offset + 2]
    )
    directory = content[ifd_offset + 2 : ifd_offset + 2 + 12 * num_entries + 4]
    if len(directory) < 12 * num_entries + 4:
        raise ValueError("the directory ends beyond the file")
    tags = {}
    for entry_offset in range(0, 12 * num_entries, 12):
        tag, field_type, num_values, offset = struct.unpack_from(
            f"{byte_order}HHII", directory, entry_offset
        )
        if field_type in _FIELD_TYPES:
            dtype = np.dtype(byte_order + _FIELD_TYPES[field_type])
            size = num_values * dtype.itemsize
            values = (
                directory[entry_offset + 8 : entry_offset + 12]
                if size <= 4
                else content[offset : offset + size]
            )
            tags[tag] = np.frombuffer(values, dtype, num_values).tolist()
    return tags


def encode_geotiff(
    cells: np.ndarray,
    epsg: int,
    xmin: float,
    ymax: float,
    cell_width: float,
    cell_height: float,
) -> bytes:
    """Encode a (bands, rows, columns) array as a float32 GeoTIFF with a single Deflate strip. No-data is NaN."""
    bands, rows, cols = cells.shape
    strip = zlib.compress(np.moveaxis(cells, 0, -1).astype("<f4").tobytes(), 1)
    model_type, crs_key = (
        (2, _GEOGRAPHIC_CRS) if epsg == EPSG_WGS84 else (1, _PROJECTED_CRS)
    )
    tags = {
        _WIDTH: (_LONG, [cols]),
        _HEIGHT: (_LONG, [rows]),
        _BITS: (_SHORT, [32] * bands),
        _COMPRESSION: (_SHORT, [_DEFLATE[0]]),
        _PHOTOMETRIC: (_SHORT, [1]),
        _STRIP_OFFSETS: (_LONG, [8]),
        _BANDS: (_SHORT, [bands]),
        _STRIP_ROWS: (_LONG, [rows]),
        _STRIP_SIZES: (_LONG, [len(strip)]),
        _PLANAR: (_SHORT, [1]),
        **({_EXTRA_SAMPLES: (_SHORT, [0] * (bands - 1))} if bands > 1 else {}),
        _SAMPLE_FORMAT: (_SHORT, [3] * bands),
        _CELL_SIZE: (_DOUBLE, [cell_width, cell_height, 0]),
        _TIE_POINT: (_DOUBLE, [0, 0, 0, xmin, ymax, 0]),
        _GEO_KEYS: (
            _SHORT,
            [
                1,
                1,
                0,
                3,
                _MODEL_TYPE,
                0,
                1,
                model_type,
                _RASTER_TYPE,
                0,
                1,
                1,
                crs_key,
                0,
                1,
                epsg,
            ],
        ),
    }
    body, entries = strip + bytes(len(strip) % 2), []
    for tag, (field_type, values) in tags.items():
        data = np.array(values, f"<{_FIELD_TYPES[field_type]}").tobytes()
        if len(data) > 4:
            body, data = body + data, struct.pack("<I", 8 + len(body))
        entries.append(struct.pack("<HHI4s", tag, field_type, len(values), data))
    directory = b"".join([struct.pack("<H", len(tags)), *entries, bytes(4)])
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + directory
