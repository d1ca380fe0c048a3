"""Stream VByte codec (Lemire, Kurz and Rupp 2018): 32-bit integers in one to four bytes, with a separate length stream.

Each control byte stores ``length - 1`` for four integers, starting at the low bits. The data bytes store
the integers in little-endian order.
"""

import numpy as np

_LENGTH_TABLE = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
# Maps each control byte to a mask of which of its four integers' sixteen bytes are stored.
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and the data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(control_size(len(values)) * 4, np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, np.compress(
        _get_byte_mask(control, len(values)), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers by scattering the data bytes to the positions given by the control bytes."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[np.flatnonzero(_get_byte_mask(control, count))] = data
    return values


def control_size(count: int) -> int:
    return (count + 3) // 4


def _get_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASK_TABLE.take(control, axis=0).ravel()[: 4 * count]
