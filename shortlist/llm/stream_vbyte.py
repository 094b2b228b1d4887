"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data in control bytes, at two bits per value starting from
the lowest bits. Each control byte indexes lookup tables that locate four values at once.
"""

from __future__ import annotations

import numpy as np

_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_SIZES = _SIZES.sum(axis=1)
_STARTS = np.cumsum(_SIZES, axis=1) - _SIZES
_MASKS = (256**_SIZES - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _SIZES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    return control.tobytes(), data[: len(data) - len(padded) + len(values)].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of :func:`encode`."""
    codes = np.frombuffer(control, np.uint8)
    sizes = _GROUP_SIZES.take(codes)
    starts = _STARTS.take(codes, axis=0) + (np.cumsum(sizes) - sizes)[:, None]
    uint32_view = np.ndarray(len(data) + 3, "<u4", data + bytes(6), strides=(1,))
    return (uint32_view[starts] & _MASKS.take(codes, axis=0)).ravel()[:count]
