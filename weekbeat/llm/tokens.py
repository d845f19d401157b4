"""Tokenization with public vocabulary files, caching the ids of each distinct text segment.

Token ids are *packed* into binary values of little-endian unsigned 32-bit integers, which
trainers can read directly and Spark's built-in functions can slice, measure and hash.
"""

import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from weekbeat.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets
from weekbeat.llm.batches import LARGE_CHUNK_BYTES, apply_in_chunks

Encoder = Callable[[list[str]], list[list[int]]]

ID_BYTES = 4
CACHE_BYTES = 96 * 2**20

_CACHE_ENTRY_BYTES = 120
_TEXTS_PER_CALL = 512
# Punctuation that ends a word, excluding characters in contractions and common special tokens.
_WORD_END_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "'<|>[]_/"
)
_WHITESPACE = " \n"
_LATIN = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")

# Tokenizer pipeline steps under which no token spans a boundary from ``_word_offsets``.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORDWISE_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL_PRE_TOKENIZER, "use_regex": True}],
    [
        {**_SPLIT_PRE_TOKENIZER, "invert": True},
        {**_BYTE_LEVEL_PRE_TOKENIZER, "use_regex": False},
    ],
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split ``ids`` at ``offsets`` and pack each segment as little-endian uint32 bytes."""
    packed = ids.astype("<u4").tobytes()
    byte_offsets = (offsets * ID_BYTES).tolist()
    return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


class SliceCache:
    """Per-task cache of packed token ids by text segment, cleared when it is full."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def packed_ids(self, texts: pa.Array, boundaries: np.ndarray) -> pa.Array:
        """Return packed ids per text, splitting the ``flatten_bytes`` buffer at ``boundaries``."""
        data, offsets = flatten_bytes(texts)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return unflatten_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cached = list(map(self._known.get, segments))
        misses = [segment for segment, ids in zip(segments, cached) if ids is None]
        encoded = list(self._encode(misses))
        self._known.update(zip(misses, encoded, strict=True))
        self._bytes += _CACHE_ENTRY_BYTES * len(misses) + sum(
            map(len, misses + encoded)
        )
        new_ids = iter(encoded)
        return [next(new_ids) if ids is None else ids for ids in cached]


class LibraryTokenizer:
    """Tokenizer backed by a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    It does not add special tokens, truncate or pad. The file contents are serialized with the
    tasks, so only the driver needs access to the file.
    """

    def __init__(self, path: str) -> None:
        library = {".json": tokenizers, ".model": sentencepiece}.get(Path(path).suffix)
        if not library:
            raise ValueError(f"expected a .json or .model vocabulary, not {path}")
        self._content = Path(path).read_bytes()
        self._is_json = library is tokenizers
        self._is_wordwise = self._is_json and _is_wordwise(json.loads(self._content))
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        self.version = hashlib.sha256(library_version + self._content).hexdigest()

    def ids(self, text: Column) -> Column:
        """Return the packed token ids of ``text``, which must not be null."""
        return apply_in_chunks(
            self._packed_ids, "binary", text, most_bytes=LARGE_CHUNK_BYTES
        )

    def count(self, text: Column) -> Column:
        """Return the number of tokens in ``text``, which must not be null."""

        def count_batch(texts: pa.Array) -> pa.Array:
            return pc.divide(pc.binary_length(self._packed_ids(texts)), ID_BYTES)

        return apply_in_chunks(
            count_batch, "bigint", text, most_bytes=LARGE_CHUNK_BYTES
        )

    def _packed_ids(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _word_offsets(data, offsets) if self._is_wordwise else np.unique(offsets)
        )
        return self._cache.packed_ids(texts, boundaries)

    @cached_property
    def _cache(self) -> SliceCache:
        if self._is_json:
            encode = _tokenizers_encoder(self._content, self._is_wordwise)
        else:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            encode = partial(processor.encode, num_threads=1)

        def encode_and_pack(segments: list[bytes]) -> Iterable[bytes]:
            for start in range(0, len(segments), _TEXTS_PER_CALL):
                id_lists = encode(
                    [*map(bytes.decode, segments[start : start + _TEXTS_PER_CALL])]
                )
                ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
                yield from pack_ids(ids, lengths_to_offsets([*map(len, id_lists)]))

        return SliceCache(encode_and_pack)


def _tokenizers_encoder(content: bytes, is_wordwise: bool) -> Encoder:
    # Spark already runs one task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _with_word_fast_path(tokenizer, encode) if is_wordwise else encode


def _with_word_fast_path(tokenizer: tokenizers.Tokenizer, encode: Encoder) -> Encoder:
    """Wrap ``encode`` to pass plain words directly to the model, at a third of the cost.

    This is safe because normalization and pre-tokenization never split such a word and map each
    of its characters independently.
    """

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    char_map = {ord(char): preprocess(char) for char in f" {_LATIN}"}
    tokenize = tokenizer.model.tokenize

    def encode_words(texts: list[str]) -> list[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, texts))
        fallback_ids = iter(
            encode([text for text, match in zip(texts, matches) if not match])
        )
        return [
            (
                [token.id for token in tokenize(text.translate(char_map))]
                if match
                else next(fallback_ids)
            )
            for text, match in zip(texts, matches)
        ]

    return encode_words


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        boundary_chars = set(token["content"]) & set(
            _WORD_END_PUNCTUATION + _WHITESPACE
        )
        return not (
            is_context_sensitive or boundary_chars or token["content"].isalpha()
        )

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_PRE_TOKENIZERS
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before whitespace that follows a visible character, and before
    word-ending punctuation that follows an ASCII letter.
    """

    def match_chars(chars: str) -> np.ndarray:
        table = bytes(chr(byte) in chars for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & match_chars(_WHITESPACE)[1:]
    is_boundary[1:-1] |= (
        match_chars(string.ascii_letters)[:-1] & match_chars(_WORD_END_PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
