"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, four per control byte, with the first value's length in the lowest
two bits. The decoder can therefore get all lengths from a lookup table instead of checking each data byte.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of which of its four values' 16 little-endian bytes are stored.
_BYTE_MASK_TABLE = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > limit
    control = np.bitwise_or.reduce(
        [extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS)]
    )
    return control, values.view(np.uint8)[_stored_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the output of `encode`."""
    padded_bytes = np.zeros(4 * count, np.uint8)
    padded_bytes[_stored_byte_mask(control, count)] = data
    return padded_bytes.view("<u4")


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASK_TABLE.take(control, axis=0).ravel()[: 4 * count]
