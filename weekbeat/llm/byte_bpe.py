"""Byte-level BPE encoding and decoding from a ranks file, with tiktoken-compatible token ids."""

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.llm import arrays
from weekbeat.llm.batches import LARGE_CHUNK_BYTES, apply_in_chunks
from weekbeat.llm.corpus import whole_text
from weekbeat.llm.pretokenizer import pretoken_offsets
from weekbeat.llm.tokens import ID_BYTES, SliceCache, pack_ids

# Pretokens up to this length are merged in a vectorised batch; a longer one would stall the batch.
_SHORT_PRETOKEN_BYTES = 32


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` and their starting byte ``offsets``.

    Special-token strings are encoded as ordinary text. Empty or null text produces no tokens.
    """
    return_type = "ids array<int>, offsets array<int>"
    encode = _Vocabulary(ranks_path).encode
    tokens = apply_in_chunks(
        encode, return_type, whole_text(), most_bytes=LARGE_CHUNK_BYTES
    )
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ``ids``, returning each ``doc_id`` with its ``decoded`` bytes.

    The output is binary because a partial token sequence may end mid-character. A null list
    decodes to empty bytes, and an out-of-vocabulary id fails the job.
    """
    decoded = apply_in_chunks(_Vocabulary(ranks_path).decode, "binary", F.col("ids"))
    return encoded.select("doc_id", decoded.alias("decoded"))


def round_trip_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, packed ``ids`` and ``decoded`` bytes."""
    round_trip = _Vocabulary(ranks_path).round_trip
    return_type = "ids binary, decoded binary"
    result = apply_in_chunks(
        round_trip, return_type, whole_text(), most_bytes=LARGE_CHUNK_BYTES
    )
    return documents.select("doc_id", result.alias("both")).select("doc_id", "both.*")


class _Vocabulary:
    """BPE vocabulary. Adjacent tokens merge if their bytes form a token, lowest rank first."""

    def __init__(self, ranks_path: str) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().strip().splitlines())
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        self._no_token = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), self._no_token])

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._ids(texts)
        _, starts = self._spelling(ids)
        starts = starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        return arrays.record(
            ids=arrays.unflatten_lists(ids, offsets),
            offsets=arrays.unflatten_lists(starts.astype(np.int32), offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        data, starts = self._spelling(ids)
        return arrays.unflatten_bytes(data, starts[offsets])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._ids(texts)
        packed = arrays.unflatten_bytes(ids.view(np.uint8), offsets * ID_BYTES)
        return arrays.record(
            ids=packed, decoded=self.decode(arrays.unflatten_lists(ids, offsets))
        )

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(self._merge)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(self._no_token)), pa.large_binary()
        )

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(
            self._cache.packed_ids(texts, pretoken_offsets(texts))
        )
        return data.view("<i4"), offsets // ID_BYTES

    def _spelling(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.flatten_bytes(self._tokens.take(ids))

    def _merge(self, pretokens: list[bytes]) -> list[bytes]:
        short_pretokens = [
            p
            for p in pretokens
            if len(p) <= _SHORT_PRETOKEN_BYTES and p not in self._ranks
        ]
        merged = dict(zip(short_pretokens, self._merge_in_step(short_pretokens)))
        return [merged.get(p) or self._merge_alone(p) for p in pretokens]

    def _merge_in_step(self, pretokens: list[bytes]) -> list[bytes]:
        """Merge sentinel-delimited pretokens in one array, one merge per pretoken per iteration."""
        sentinel = self._no_token
        ids = self._byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)]
        ids = np.insert(
            ids, arrays.lengths_to_offsets([*map(len, pretokens)]), sentinel
        )
        ranks = np.full(len(ids), sentinel)
        changed = np.arange(len(ids) - 1)
        while len(changed):
            pairs = ids[changed] << 32 | ids[changed + 1]
            ranks[changed] = self._merged[arrays.find_sorted(self._pairs, pairs)]
            candidates = ranks << 32 | np.arange(len(ids))
            best_merges = np.minimum.reduceat(
                candidates, np.flatnonzero(ids == sentinel)
            )
            left = best_merges[best_merges >> 32 != sentinel] & 0xFFFFFFFF
            ids[left] = ranks[left]
            ids = np.delete(ids, left + 1)
            ranks = np.delete(ranks, left + 1)
            left -= np.arange(len(left))
            changed = np.concatenate([left - 1, left])
        boundaries = np.flatnonzero(ids == sentinel)
        return pack_ids(
            np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
        )

    def _merge_alone(self, data: bytes) -> bytes:
        """Merge one pretoken using a heap in O(n log n), unless it is already a single token."""
        ranks = self._ranks
        if data in ranks:
            return ranks[data].to_bytes(ID_BYTES, "little")
        end_by_start = {start: start + 1 for start in range(len(data))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if data[start:end] in ranks:
                    heapq.heappush(heap, (ranks[data[start:end]], start, boundary, end))

        for boundary in range(1, len(data)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if start_by_end.get(boundary) == start and end_by_start[boundary] == end:
                del start_by_end[boundary], end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [ranks[data[start:end]] for start, end in end_by_start.items()], "<u4"
        ).tobytes()
