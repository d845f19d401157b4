"""Word shingle sets and one-permutation MinHash signatures for documents.

Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than
the shingle width yields a single shingle of all its words, and a text without words yields none.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from weekbeat.llm import arrays
from weekbeat.llm.batches import apply_in_chunks

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_CHUNK = 4096


def count_shared_shingles(left_text: Column, right_text: Column, width: int) -> Column:
    """Count the distinct shingles two texts share, comparing words rather than hashes."""

    def extract_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(zip(*(words[start:] for start in range(min(width, len(words))))))

    def count_shared(*columns: pa.Array) -> pa.Array:
        pairs = zip(*(texts.cast(pa.large_binary()).to_pylist() for texts in columns))
        return pa.array(
            [
                len(extract_shingles(left) & extract_shingles(right))
                for left, right in pairs
            ]
        )

    return apply_in_chunks(count_shared, "bigint", left_text, right_text)


def hashed_shingles(text: Column, width: int) -> Column:
    """Return the distinct 64-bit hashes of a text's shingles."""

    def compute_distinct_hashes(texts: pa.Array) -> pa.Array:
        hashes, offsets = arrays.deduplicate_within_segments(
            *shingle_hashes(texts, width), len(texts)
        )
        return arrays.unflatten_lists(hashes.view(np.int64), offsets)

    return apply_in_chunks(compute_distinct_hashes, "array<bigint>", text)


def banded_signature(text: Column, width: int, bands: int, band_rows: int) -> Column:
    """Return a struct of the shingle set's ``size`` and its LSH ``buckets``, one hash per band."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, doc_indices = shingle_hashes(texts, width)
        signatures = minhash_signatures(
            hashes, doc_indices, len(texts), bands * band_rows
        )
        buckets = arrays.hash_rows(signatures.reshape(-1, band_rows))
        buckets += np.tile(arrays.splitmix64(np.arange(bands)), len(texts))
        return arrays.record(
            size=np.diff(
                arrays.deduplicate_within_segments(hashes, doc_indices, len(texts))[1]
            ),
            buckets=arrays.unflatten_lists(
                buckets.view(np.int64), np.arange(len(texts) + 1) * bands
            ),
        )

    return apply_in_chunks(
        compute_signatures, "size bigint, buckets array<bigint>", text
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and document index of every shingle, including duplicates."""
    data, offsets = arrays.flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != arrays.SPACE) & ((data < 0x09) | (data > 0x0D))
    word_offsets, doc_indices = arrays.find_runs(in_word, offsets)
    word_hashes = np.diff(
        arrays.prefix_hashes(data[in_word], word_offsets)[word_offsets]
    )

    word_counts = np.bincount(doc_indices, minlength=len(texts))
    positions = arrays.segment_positions(arrays.lengths_to_offsets(word_counts))
    remaining_words = word_counts[doc_indices] - positions
    columns = [
        np.where(remaining_words > shift, np.roll(word_hashes, -shift), 0)
        for shift in range(width)
    ]
    is_shingle_start = (remaining_words >= width) | (positions == 0)
    return (
        arrays.hash_rows(np.stack(columns).T)[is_shingle_start],
        doc_indices[is_shingle_start],
    )


def minhash_signatures(
    hashes: np.ndarray, doc_indices: np.ndarray, doc_count: int, bins: int
) -> np.ndarray:
    """Return one row per document with the minimum hash in each of ``bins`` equal hash ranges.

    Each empty bin follows its own pseudorandom probe sequence, shared by all documents, and copies
    the first non-empty bin. See Shrivastava, "Optimal Densification for Fast and Accurate
    Minwise Hashing" (2017).
    """
    min_hashes = np.full(doc_count * bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, doc_indices * bins + _bin_index(hashes, bins), hashes)

    densified = min_hashes.copy()
    has_shingles = np.repeat(np.bincount(doc_indices, minlength=doc_count) > 0, bins)
    empty_indices = np.flatnonzero((min_hashes == _EMPTY_BIN) & has_shingles)
    attempts = np.arange(1)
    while len(empty_indices):
        attempts = (
            attempts[-1] + 1 + np.arange(1 + _PROBES_PER_CHUNK // len(empty_indices))
        )
        bin_ids = empty_indices[:, None] % bins
        probed_hashes = min_hashes[
            empty_indices[:, None]
            - bin_ids
            + _bin_index(arrays.splitmix64(bin_ids + attempts * bins), bins)
        ]
        densified[empty_indices] = probed_hashes[
            np.arange(len(empty_indices)), (probed_hashes != _EMPTY_BIN).argmax(axis=1)
        ]
        empty_indices = empty_indices[densified[empty_indices] == _EMPTY_BIN]
    return densified.reshape(doc_count, bins)


def _bin_index(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> 32) * bins >> 32).view(np.int64)
