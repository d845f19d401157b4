"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1, at about 3.3 bits per key.

Each level hashes the remaining keys into a bit array and sets the bits that exactly one key maps
to. A key's slot is the number of set bits before its own. See Limasset et al., "Fast and Scalable
Minimal Perfect Hashing for Massive Key Sets" (2017).
"""

import numpy as np

from weekbeat.llm.arrays import hash_rows

_BITS_PER_KEY = 2


def build_levels(keys: np.ndarray) -> bytes:
    """Build the packed bit arrays of all levels. Keys must be distinct rows of unsigned integers."""
    levels = []
    while len(keys):
        size = _BITS_PER_KEY * len(keys)
        positions = _bit_positions(keys, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        keys = keys[~levels[-1][positions]]
    return np.packbits(np.concatenate(levels)).tobytes() if levels else b""


def find_slots(levels: bytes, key_count: int, keys: np.ndarray) -> np.ndarray:
    """Look up slots in a hash of ``key_count`` keys. Unknown keys get an arbitrary slot or -1."""
    bits = np.unpackbits(np.frombuffer(levels, np.uint8)).astype(bool)
    ranks = np.cumsum(bits)
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level, start, remaining_count = 0, 0, key_count
    while remaining_count:
        size = _BITS_PER_KEY * remaining_count
        positions = start + _bit_positions(keys[pending], level, size)
        is_set = bits[positions]
        slots[pending[is_set]] = ranks[positions[is_set]] - 1
        pending = pending[~is_set]
        level = level + 1
        start = start + size
        remaining_count = key_count - int(ranks[start - 1])
    return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_rows(keys, level) % size).astype(np.int64)
