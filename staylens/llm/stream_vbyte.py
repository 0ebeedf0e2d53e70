"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per integer, or one control byte per group of four. Each
control byte determines which of its group's sixteen bytes are stored, so decoding is a single table lookup.
"""

import numpy as np

_VALUE_DTYPE = np.dtype("<u4")
_CONTROL_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Indexed by control byte, then by integer within its group of four, then by byte within the integer.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CONTROL_SHIFTS & 3)[:, :, None]
)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, _VALUE_DTYPE)
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[offset::4] << shift for offset, shift in enumerate(_CONTROL_SHIFTS)
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)
        .compress(_STORED_BYTE_MASKS.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    byte_mask = _STORED_BYTE_MASKS.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()
    decoded = np.zeros(len(byte_mask), np.uint8)
    decoded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return decoded.view(_VALUE_DTYPE)[:count]
