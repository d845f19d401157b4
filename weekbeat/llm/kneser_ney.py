"""Per-language character n-gram models with interpolated Kneser-Ney smoothing.

Texts are normalized to lowercase words, each followed by a single space. Spark counts and smooths
the n-grams of all training texts; the fitted models are sorted arrays that tasks use for lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.llm import arrays
from weekbeat.llm.batches import LARGE_CHUNK_BYTES, iter_chunks, limit_arrow_batch_size
from weekbeat.operators.joins import join_lookup
from weekbeat.workspace import materialize, scratch_scope

# Unigram probabilities are interpolated with a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class CharacterModel:
    """An n-gram lookup table keyed by sorted ``hashes``.

    ``own`` is the discounted probability of an n-gram's last character given the preceding ones.
    ``passed`` is its backoff weight when it is used as a context. Both arrays end with an extra
    entry for unseen n-grams.
    """

    hashes: np.ndarray
    own: np.ndarray
    passed: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Deserialize a model from ``to_table`` output. Rows may be in any order."""
        hashes = table["hash"].cast(pa.uint64(), safe=False)
        sort_indices = pc.sort_indices(hashes)
        probs, backoff = (
            table[name].take(sort_indices).to_numpy() for name in ("own", "passed")
        )
        return cls(hashes.take(sort_indices).drop_null().to_numpy(), probs, backoff)

    def to_table(self) -> pa.Table:
        """Serialize to one row per n-gram, plus a row with a null ``hash`` for unseen n-grams."""
        hashes = pa.chunked_array([self.hashes.view(np.int64), [None]], pa.int64())
        return pa.table({"hash": hashes, "own": self.own, "passed": self.passed})


def fit_character_models(
    examples: DataFrame, order: int, most_grams: int | None = None
) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` that has a ``text`` containing letters, sorted by language.

    All texts are counted, and all n-grams are kept by default. If ``most_grams`` is set, n-grams
    beyond that limit are pruned, starting with the rarest within their language and length, and
    their probability mass backs off to the shorter context.
    """
    with scratch_scope():
        ngrams = _smooth_counts(_counts(examples, order))
        if most_grams is not None:
            ngrams = ngrams.orderBy(F.desc("share"), "lang", "gram").limit(most_grams)
        table = ngrams.select("lang", "gram", "own").toArrow().sort_by("gram")
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    return {
        lang: _build_model(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def cross_entropies(
    models: list[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, models) matrix of cross-entropy in bits per character, and text lengths."""
    ngrams, ngram_indices, lengths = _extract_ngrams(texts, order)
    starts = arrays.lengths_to_offsets(lengths)[:-1][lengths > 0]
    bits = np.zeros((len(texts), len(models)))
    for model_index, probs in enumerate(ngram_probabilities(models, ngrams)):
        bits[lengths > 0, model_index] = np.add.reduceat(
            -np.log2(probs)[ngram_indices], starts
        )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last code point given its context."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    hashes = [
        (arrays.hash_rows(suffix), arrays.hash_rows(suffix[:, :-1]))
        for suffix in suffixes
    ]
    unique_hashes, inverse = np.unique(np.array(hashes), return_inverse=True)
    for model in models:
        indices = arrays.find_sorted(model.hashes, unique_hashes)
        discounted = model.own[indices]
        backoff = model.passed[indices]
        probs = 1 / ALPHABET_SIZE
        for ngram_indices, context_indices in inverse:
            probs = discounted[ngram_indices] + backoff[context_indices] * probs
        yield probs


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text lengths."""
    code_points, offsets = arrays.lowercase_letter_code_points(texts)
    code_points = np.insert(code_points, offsets[1:], arrays.SPACE)
    is_letter = code_points != arrays.SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(
        keep_mask, offsets[:-1] + np.arange(len(texts)), dtype=np.int64
    )

    pad_at = np.repeat(arrays.lengths_to_offsets(lengths)[:-1], order)
    windows = sliding_window_view(
        np.insert(code_points[keep_mask], pad_at, arrays.SPACE), order
    )
    valid_mask = np.insert(np.ones(lengths.sum(), bool), pad_at, False)[order - 1 :]
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes += column
        hashes *= _ODD_MULTIPLIER
    encoded = pa.array(hashes[valid_mask]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy()
    window_indices = np.zeros(len(encoded.dictionary), np.int64)
    window_indices[ngram_indices] = np.flatnonzero(valid_mask)
    return windows[window_indices], ngram_indices, lengths


def _counts(examples: DataFrame, order: int) -> DataFrame:
    """Compute raw counts for the highest-order n-grams and continuation counts for lower orders."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunks(texts, LARGE_CHUNK_BYTES):
                    windows, ngram_indices, _ = _extract_ngrams(chunk, order)
                    ngrams = pa.array(windows.ravel().view(f"<U{order}"), pa.string())
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams,
                        np.bincount(ngram_indices),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    limit_arrow_batch_size()
    partial_counts = examples.mapInArrow(
        count_ngrams, "lang string, gram string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = counts.withColumn("length", F.expr(f"explode(sequence(2, {order}))"))
    suffixes = suffixes.selectExpr("lang", "right(gram, length) AS gram").distinct()
    continuation_counts = suffixes.groupBy(
        "lang", F.expr("substring(gram, 2) AS gram")
    ).count()
    return materialize(
        counts.union(continuation_counts).withColumn("length", F.length("gram"))
    )


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Add discounted probability (``own``) and frequency by language and length (``share``)."""
    n1 = "count_if(count = 1)"
    n2 = "count_if(count = 2)"
    discounts = counts.groupBy("lang", "length").agg(
        F.expr(f"({n1} + 1) / ({n1} + 2 * {n2} + 2) AS discount"),
        F.expr("sum(count) AS total"),
    )
    # Window partitions are bounded by the alphabet size: one row per distinct next character.
    context_window = Window.partitionBy("lang", F.expr("left(gram, length - 1)"))
    return join_lookup(counts, discounts, ["lang", "length"]).select(
        "lang",
        "gram",
        (F.expr("count - discount") / F.sum("count").over(context_window)).alias("own"),
        F.expr("count / total AS share"),
    )


def _build_model(table: pa.Table, order: int) -> CharacterModel:
    ngram_hashes, context_hashes, probs = [], [], []
    for length in range(1, order + 1):
        ngrams = table.filter(pc.utf8_length(pc.field("gram")) == length)
        code_points = arrays.code_points(ngrams["gram"].combine_chunks())[0].reshape(
            -1, length
        )
        ngram_hashes.append(arrays.hash_rows(code_points))
        context_hashes.append(arrays.hash_rows(code_points[:, :-1]))
        probs.append(ngrams["own"].to_numpy())
    all_hashes = np.array(
        [np.concatenate(ngram_hashes), np.concatenate(context_hashes)]
    )
    hashes, inverse = np.unique(all_hashes, return_inverse=True)
    discounted, mass = (
        np.bincount(idx, np.concatenate(probs), len(hashes) + 1) for idx in inverse
    )
    return CharacterModel(hashes, discounted, np.maximum(1 - mass, np.finfo(float).eps))
