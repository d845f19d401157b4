"""Utilities for ragged arrays, stored as a flat NumPy array plus segment start ``offsets``.

For n segments (such as texts) there are n + 1 offsets, and the last one is the total length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of True per segment; return offsets into the selected elements and segment ids."""
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    segment_starts = offsets[offsets < len(mask)]
    is_run_start[segment_starts] = mask[segment_starts]
    run_offsets = np.append(np.flatnonzero(is_run_start[mask]), np.count_nonzero(mask))
    return run_offsets, segment_ids(
        np.searchsorted(np.flatnonzero(is_run_start), offsets)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string or binary array into bytes and offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into Unicode code points and offsets."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_code_points(
    codepoints: np.ndarray, func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Map each code point to a value, evaluating ``func`` on the distinct characters only."""
    codepoints = codepoints.astype(np.intp)
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    values = func(pa.array(map(chr, unique_codepoints), pa.string()))
    lookup_table = np.zeros(unique_codepoints.max(initial=0) + 1, values.dtype)
    lookup_table[unique_codepoints] = values
    return lookup_table[codepoints]


def lowercase_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``code_points``, but with letters lowercased and non-letters replaced by spaces."""

    def normalize(characters: pa.Array) -> np.ndarray:
        letters = pc.if_else(
            pc.utf8_is_alpha(characters), pc.utf8_lower(characters), " "
        )
        return code_points(letters)[0]

    codepoints, offsets = code_points(texts)
    return map_code_points(codepoints, normalize), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_rows(matrix: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each row of an unsigned integer matrix."""
    hashes = splitmix64(np.full(len(matrix), seed))
    for column in matrix.T:
        hashes = splitmix64(hashes ^ column)
    return hashes


def prefix_hashes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return cumulative sums ``s`` where ``s[end] - s[segment_start]`` hashes a segment prefix."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        splitmix64(segment_positions(offsets) << 32 | symbols), out=prefix_sums[1:]
    )
    return prefix_sums


def deduplicate_within_segments(
    hashes: np.ndarray, segments: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first occurrence of each hash per segment; return the hashes and new offsets."""
    codes = (
        pa.array(hashes + splitmix64(np.arange(num_segments))[segments])
        .dictionary_encode()
        .indices
    )
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1)
    )
    return hashes[first_indices], np.searchsorted(
        segments[first_indices], np.arange(num_segments + 1)
    )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)
