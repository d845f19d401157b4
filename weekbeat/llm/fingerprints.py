"""Similarity digests built from a text's statistically improbable byte windows.

Windows are ranked by how rare their entropy is in a corpus. Those that outrank their neighbours
often enough are selected as features and inserted, in order, into a sequence of Bloom filters.
Texts with common passages share features, and therefore bits. See Roussev, "Data Fingerprinting
with Similarity Digests" (2010).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from weekbeat.llm import arrays
from weekbeat.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    apply_in_chunks,
    limit_arrow_batch_size,
)
from weekbeat.llm.corpus import whole_text

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1000
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# c * log2(c) in fixed point, so rolling sums are exact regardless of a text's offset in its chunk.
_COUNT_LOG_COUNT_TABLE = np.array(
    [round(1024 * math.log2(c**c)) for c in range(WINDOW_BYTES + 1)], np.int32
)
_FILTER_PAIRS_PER_CHUNK = 2**15


def entropy_ranks(documents: DataFrame) -> list[int]:
    """Rank entropy classes by window count across all documents, with 0 as the rarest.

    Digests are only comparable if built with the same ranks, so store the ranks alongside them.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"], CHUNK_BYTES):
                data, _, valid_mask = _pad_texts(texts)
                counts += np.bincount(
                    entropy_classes(data)[valid_mask], minlength=ENTROPY_CLASSES
                )
        yield pa.record_batch(
            {"entropy": np.flatnonzero(counts), "windows": counts[counts > 0]}
        )

    limit_arrow_batch_size()
    texts = documents.select(whole_text().alias("text"))
    partition_counts = texts.mapInArrow(count_windows, "entropy bigint, windows bigint")
    totals = dict(partition_counts.groupBy("entropy").sum("windows").collect())
    rarest_first = sorted(
        range(ENTROPY_CLASSES), key=lambda entropy: (totals.get(entropy, 0), -entropy)
    )
    return np.argsort(rarest_first).tolist()


def fingerprint_documents(documents: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint``: 256 bytes per group of up to 160 features.

    Identical texts have identical fingerprints. Text shorter than a window yields one feature, and
    empty or null text yields an empty fingerprint.
    """
    fingerprint = apply_in_chunks(
        lambda texts: digests(texts, ranks), "binary", whole_text()
    )
    return documents.select("doc_id", fingerprint.alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints as chance-corrected bit overlap, from 0 to 1.

    Identical fingerprints score 1. An empty or null fingerprint scores 0 against a non-empty one.
    """
    return apply_in_chunks(_fingerprint_similarities, "double", left, right)


def compare_texts(text_col: str, others: Sequence[str], ranks: Sequence[int]) -> Column:
    """Fingerprint ``text_col`` and compare it with each column in ``others`` in one pass.

    Returns a struct with the ``fingerprints`` of all columns (``text_col`` first) and ``likeness``,
    the similarity of ``text_col`` to each of the others.
    """

    def compare(*columns: pa.Array) -> pa.Array:
        num_rows, num_cols = len(columns[0]), len(columns)
        texts = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = digests(texts.dictionary, ranks)
        text_indices = texts.indices.to_numpy().reshape(num_cols, num_rows).T
        pairs = np.repeat(text_indices[:, 0], num_cols - 1), text_indices[:, 1:].ravel()
        offsets = np.arange(num_rows + 1)
        return arrays.record(
            fingerprints=arrays.unflatten_lists(
                fingerprints.take(text_indices.ravel()), offsets * num_cols
            ),
            likeness=arrays.unflatten_lists(
                _fingerprint_similarities(*map(fingerprints.take, pairs)),
                offsets * (num_cols - 1),
            ),
        )

    return_type = "fingerprints array<binary>, likeness array<double>"
    return apply_in_chunks(compare, return_type, *map(whole_text, (text_col, *others)))


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding window in ``data``, quantised to an entropy class."""
    matches_before = np.zeros_like(data)
    matches_after = np.zeros_like(data)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    # A byte raises the window's sum of c * log2(c) as it enters, and lowers it as it leaves.
    increments = np.diff(_COUNT_LOG_COUNT_TABLE)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    rolling_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return (
        (_COUNT_LOG_COUNT_TABLE[-1] - rolling_sums)
        * (ENTROPY_CLASSES - 1)
        // _COUNT_LOG_COUNT_TABLE[-1]
    )


def digests(texts: pa.Array, ranks: Sequence[int]) -> pa.Array:
    """Compute each text's similarity digest as a sequence of Bloom filters."""
    data, starts, valid_mask = _pad_texts(texts)
    window_ranks = np.where(
        valid_mask, np.take(ranks, entropy_classes(data)), ENTROPY_CLASSES
    )
    selected = np.flatnonzero(
        valid_mask & (_popularity_scores(window_ranks) >= MIN_POPULARITY)
    )
    hashes = arrays.hash_rows(
        sliding_window_view(data, WINDOW_BYTES)[selected].view(np.uint64)
    )
    text_indices = np.searchsorted(starts, selected, side="right") - 1
    hashes, offsets = arrays.deduplicate_within_segments(
        hashes, text_indices, len(texts)
    )

    filter_offsets = arrays.lengths_to_offsets(
        -(-np.diff(offsets) // FEATURES_PER_FILTER)
    )
    filter_ids = (
        filter_offsets[arrays.segment_ids(offsets)]
        + arrays.segment_positions(offsets) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for hash_index in range(BITS_PER_FEATURE):
        bits[filter_ids, hashes // FILTER_BITS**hash_index % FILTER_BITS] = True
    return arrays.unflatten_bytes(np.packbits(bits), filter_offsets * FILTER_BITS // 8)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad one window around each text; return the bytes, text starts and valid-window mask."""
    data, offsets = arrays.flatten_bytes(texts)
    data = np.insert(data, np.repeat(offsets, WINDOW_BYTES), 0xFF)
    starts = offsets[:-1] + WINDOW_BYTES * np.arange(1, len(offsets))
    lengths = np.diff(offsets)
    mask_deltas = np.zeros(len(data) - WINDOW_BYTES + 1, np.int8)
    mask_deltas[starts] += 1
    mask_deltas[starts + np.maximum(lengths - WINDOW_BYTES + 1, lengths > 0)] -= 1
    return data, starts, np.cumsum(mask_deltas, dtype=np.int8).view(bool)


def _popularity_scores(ranks: np.ndarray) -> np.ndarray:
    """Count how often each position is the leftmost minimum of a sliding window over ``ranks``."""
    padded = np.pad(
        ranks.astype(np.int64), (0, WINDOW_BYTES - 1), constant_values=ENTROPY_CLASSES
    )
    rolling_min = padded << 32 | np.arange(len(padded))
    span = 1
    while span < WINDOW_BYTES:
        rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
        span = 2 * span
    return np.bincount(rolling_min & 0xFFFFFFFF, minlength=len(ranks))


def _fingerprint_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones.fill_null(b"").to_pylist(), others.fill_null(b"").to_pylist())
    return pa.array([_fingerprint_similarity(*pair) for pair in pairs], pa.float64())


def _fingerprint_similarity(first: bytes, second: bytes) -> float:
    """Score similarity by pairing each filter in either digest with its best match in the other."""
    if first == second or not first or not second:
        return float(first == second)
    left, right = (
        np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64)
        for x in (first, second)
    )
    right_bits = _count_bits(right)
    left_score = 0.0
    right_scores = np.zeros(len(right))
    block_size = max(1, _FILTER_PAIRS_PER_CHUNK // len(right))
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size, None]
        shared = _estimate_shared_bits(
            _count_bits(block & right), _count_bits(block), right_bits
        )
        left_score += shared.max(axis=1).sum()
        right_scores = np.maximum(right_scores, shared.max(axis=0))
    return min(
        1.0,
        (left_score + right_scores.sum()) / int.from_bytes(first + second).bit_count(),
    )


def _count_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=float)


def _estimate_shared_bits(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Estimate the bits set by shared features, or 0 where the overlap could be due to chance."""
    expected = left_bits * right_bits / FILTER_BITS
    max_overlap = np.minimum(left_bits, right_bits)
    is_significant = overlap >= np.maximum(
        expected + 3 * np.sqrt(expected), BITS_PER_FEATURE
    )
    return (
        is_significant * max_overlap * (overlap - expected) / (max_overlap - expected)
    )
