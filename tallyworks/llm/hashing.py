"""Vectorised 64-bit hashing of short strings and ranges, avoiding a Python call per value."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
_SPANS_PER_BATCH = 2**14


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finaliser, a bijection where each output bit depends on every input bit."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def xxh64(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each byte span, falling back to ``xxhash`` at 32 bytes or more."""
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = stops - starts
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        hashes[batch] = _xxh64_short(
            lanes, starts[batch], sizes[batch] & (_STRIPE_BYTES - 1), seed
        )
    long_idx = np.flatnonzero(sizes >= _STRIPE_BYTES)
    spans = zip(starts[long_idx].tolist(), stops[long_idx].tolist(), strict=True)
    hashes[long_idx] = [
        xxhash.xxh64_intdigest(padded[start:stop], seed) for start, stop in spans
    ]
    return hashes


class RollingHasher:
    """Polynomial rolling hash over ranges of 64-bit values, computed from prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(np.full(len(values), _P1)), out=self._sums[1:])
        self._inverses = np.cumprod(
            np.full(len(values), pow(int(_P1), -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each non-empty range."""
        return (self._sums[stops] - self._sums[starts]) * self._inverses[starts]


def _xxh64_short(
    lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Hash spans shorter than one stripe, consuming eight, then four, then one byte at a time."""
    state = sizes.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in (0, 8, 16):
        idx = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[idx] + offset] * _P2, 31) * _P1
        state[idx] = _rotate_left(state[idx] ^ lane, 27) * _P1 + _P4
    tail = lanes[starts + (sizes & ~7)]
    idx = np.flatnonzero(sizes & 4 > 0)
    state[idx] = (
        _rotate_left(state[idx] ^ (tail[idx] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail[idx] >>= 32
    for byte_pos in range(3):
        idx = np.flatnonzero(sizes & 3 > byte_pos)
        state[idx] = (
            _rotate_left(state[idx] ^ (tail[idx] >> 8 * byte_pos & 0xFF) * _P5, 11)
            * _P1
        )
    return avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
