"""Variable-byte encoding of 32-bit integers, with the lengths in a separate control stream.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each integer takes one to four
little-endian bytes in the data stream. Each control byte stores the byte lengths of four integers
as 2-bit codes (length minus one), starting at the least significant bits.
"""

import numpy as np

# Lookup tables by control byte: which of the 16 bytes of its four integers are in the data stream.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control and data streams."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = values.view(np.uint8).compress(_get_byte_mask(control, len(values)))
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers encoded by ``pack``. Raise ValueError on a length mismatch."""
    byte_positions = np.flatnonzero(
        _get_byte_mask(np.frombuffer(control, np.uint8), count)
    )
    if len(control) != -(-count // 4) or len(byte_positions) != len(data):
        raise ValueError(f"The control and data bytes do not hold {count} numbers")
    decoded = np.zeros(4 * count, np.uint8)
    decoded[byte_positions] = np.frombuffer(data, np.uint8)
    return decoded.view("<u4")


def _get_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
