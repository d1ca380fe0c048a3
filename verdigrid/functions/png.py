"""PNG encoding for square tiles."""

import math
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from verdigrid.functions.arrow import to_numpy_views

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_EIGHT_BIT_RGBA = bytes([8, 6, 0, 0, 0])


def encode_png(rgba: np.ndarray) -> bytes:
    """Encode a square tile of unsigned 0xRRGGBBAA pixels in row-major order as a PNG."""
    tile_size = math.isqrt(rgba.size)
    # Each scanline starts with filter type 0 (no filtering).
    scanlines = np.zeros((tile_size, 1 + 4 * tile_size), np.uint8)
    scanlines[:, 1:] = rgba.astype(">u4").view(np.uint8).reshape(tile_size, -1)
    header = struct.pack(">II", tile_size, tile_size) + _EIGHT_BIT_RGBA
    return (
        _SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", zlib.compress(scanlines, 3))
        + _encode_chunk(b"IEND", b"")
    )


def encode_png_column(rgba: Column | str) -> Column:
    """Apply :func:`encode_png` to an array column using an Arrow UDF."""

    def encode(tiles: pa.Array) -> pa.Array:
        return pa.array(map(encode_png, to_numpy_views(tiles)), pa.binary())

    return F.arrow_udf(encode, "binary")(rgba)


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
