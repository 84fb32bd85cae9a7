"""Stream VByte codec: unsigned 32-bit integers in one to four bytes each, with lengths in separate control bytes.

See Lemire et al., "Stream VByte: Faster Byte-Oriented Integer Compression", 2018. Each control byte holds four
2-bit codes (byte length minus one), starting from the least significant bits. The data bytes are little-endian.
"""

from __future__ import annotations

import numpy as np

_GROUP_SIZE = 4
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1
# Lookup table from control byte to a mask of the stored bytes among the 16 bytes of its four 32-bit integers.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * _GROUP_SIZE)


def control_size(count: int) -> int:
    return -(-count // _GROUP_SIZE)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as all control bytes followed by all data bytes."""
    padded = np.zeros(_GROUP_SIZE * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes()
        + padded.view(np.uint8)
        .compress(_stored_byte_mask(control, len(values)))
        .tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode ``count`` values, using one table lookup per control byte to position the data bytes."""
    buffer = np.frombuffer(encoded, np.uint8)
    control = buffer[: control_size(count)]
    data = buffer[control_size(count) :]
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[np.flatnonzero(_stored_byte_mask(control, count))] = data
    return values


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
