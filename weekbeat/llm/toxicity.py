"""Toxicity scoring with a factorization machine over hashed terms.

The model captures pairwise interactions, so an insult combined with a mention of a group can
score higher than the two do separately. Terms are the lowercased words of the full text, plus
their prefixes as a language-independent approximation of stemming.
"""

from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.llm import arrays
from weekbeat.llm.batches import apply_in_chunks
from weekbeat.llm.corpus import majority_labels, whole_text
from weekbeat.llm.factorization import (
    ENTRY_DTYPE,
    NUM_FACTORS,
    FactorizationMachine,
    SparseRows,
    SpilledRows,
)
from weekbeat.sources.datasets import write_dataset
from weekbeat.workspace import materialize, scratch_scope

THRESHOLD = 0.5
EXAMPLES_PER_LABEL = 20_000
MODEL_DATASET = "toxicity_model"

_STEM_LENGTHS = (3, 5)
_BLOCK_ROWS = 4096
_TEXT_BYTES_PER_CHUNK = 2**21
# Terms are slightly down-weighted in texts longer than this, which have more chance matches.
_TYPICAL_WORD_COUNT = 200
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "terms": pa.list_(pa.int64()),
        "bias": _FLOAT_LIST_TYPE,
        "weights": _FLOAT_LIST_TYPE,
        "factors": pa.list_(_FLOAT_LIST_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` and the hashed ``terms`` selected as its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model saved in ``model_dir``, raising an error if there is none."""
        row = spark.read.parquet(f"{model_dir}/{MODEL_DATASET}").first()
        terms = np.array(row.terms, np.int64).view(np.uint64)
        factors = np.reshape(row.factors, (len(row.factors), len(terms)))
        machine = FactorizationMachine(
            np.array(row.bias), np.array(row.weights), factors
        )
        return cls(terms, machine)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the ``toxicity_model`` dataset so later runs score consistently."""
        params = {"terms": self.terms.view(np.int64), **vars(self.machine)}
        row = {name: values.tolist() for name, values in params.items()}
        model_df = spark.createDataFrame(pa.Table.from_pylist([row], _MODEL_SCHEMA))
        write_dataset(model_df, model_dir, MODEL_DATASET)

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of ``text``, which must not be null."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.machine.predict(_extract_features(texts, self.terms)))

        return apply_in_chunks(score_batch, "double", text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    factors: int = NUM_FACTORS,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``examples_per_label`` documents per class are sampled by id hash and reweighted to the
    original class distribution. Every term in the sample, however rare, gets a weight and a
    latent vector, so training memory scales with vocabulary size. The examples are spilled to a
    temporary file. The model retains only terms that regularization does not shrink to zero.
    With no labels, no text is classified as toxic.
    """
    with TemporaryFile() as spill_file:
        with scratch_scope():
            doc_labels = majority_labels(labels, "toxic").join(
                documents.select("doc_id"), "doc_id", "semi"
            )
            doc_labels = materialize(doc_labels)
            counts_df = doc_labels.selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            )
            class_counts = np.array(counts_df.first())
            sample_sizes = np.minimum(class_counts, examples_per_label)
            class_weights = (
                class_counts
                / np.maximum(sample_sizes, 1)
                * sample_sizes.sum()
                / max(class_counts.sum(), 1)
            )
            examples = materialize(
                _sample_examples(documents, doc_labels, examples_per_label)
            )
            terms = _build_vocabulary(examples)
            num_blocks = int(sample_sizes.sum()) // _BLOCK_ROWS + 1
            rows, targets = _spill_training_rows(
                examples, terms, num_blocks, spill_file
            )
        machine = FactorizationMachine.fit(
            rows, targets, class_weights[targets], len(terms), factors
        )
    active_features, machine = machine.without_zeros()
    return ToxicityModel(terms[active_features], machine)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    A text with no terms in the model's vocabulary, such as an empty one, gets the base rate.
    """
    scored = documents.select("doc_id", model.score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` classifies as non-toxic, preserving all columns."""
    return documents.filter(model.score(whole_text()) < THRESHOLD)


def _sample_examples(
    documents: DataFrame, doc_labels: DataFrame, max_per_label: int
) -> DataFrame:
    non_toxic, toxic = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", whole_text().alias("text"))
    sampled = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    return sampled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _build_vocabulary(examples: DataFrame) -> np.ndarray:
    """Return the sorted, distinct term hashes in ``examples``."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        hashes, doc_indices, _ = _extract_terms(texts)
        hashes, offsets = arrays.deduplicate_within_segments(
            hashes, doc_indices, len(texts)
        )
        return arrays.unflatten_lists(hashes.view(np.int64), offsets)

    terms = apply_in_chunks(extract_distinct_terms, "array<bigint>", F.col("text"))
    vocabulary = (
        examples.select(F.explode_outer(terms).alias("term")).dropna().distinct()
    )
    return np.sort(vocabulary.toArrow()["term"].to_numpy().view(np.uint64))


def _spill_training_rows(
    examples: DataFrame, vocabulary: np.ndarray, num_blocks: int, spill_file: BinaryIO
) -> tuple[SpilledRows, np.ndarray]:
    """Write the examples' features to ``spill_file`` and return the spilled rows and labels.

    The driver fetches a few megabytes at a time. Rows are hashed by id into ``num_blocks`` blocks
    and indexed by block and id, so the result does not depend on arrival order.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        hashes, doc_indices, word_counts = _extract_terms(texts)
        rows = _build_feature_matrix(
            np.searchsorted(vocabulary, hashes), doc_indices, word_counts
        )
        entries = np.empty(len(rows.features), ENTRY_DTYPE)
        entries["feature"], entries["value"] = rows.features, rows.values
        return arrays.unflatten_bytes(
            entries.view(np.uint8), rows.offsets * ENTRY_DTYPE.itemsize
        )

    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    featurized = examples.select(
        F.pmod(F.hash("doc_id"), num_blocks).alias("block"),
        "doc_id",
        "label",
        apply_in_chunks(featurize, "binary", F.col("text")).alias("entries"),
    ).repartition(text_bytes // _TEXT_BYTES_PER_CHUNK + 1, "doc_id")
    index = []
    for block, doc_id, label, entries in featurized.toLocalIterator():
        index.append((block, doc_id, label, spill_file.tell(), len(entries)))
        spill_file.write(entries)
    labels, starts, sizes = (
        np.array([row[2:] for row in sorted(index)], np.int64).reshape(-1, 3).T
    )
    return SpilledRows(spill_file, starts, sizes), labels


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes and their document indices in input order, and each text's word count."""
    code_points, offsets = arrays.lowercase_letter_code_points(texts)
    is_letter = code_points != arrays.SPACE
    word_offsets, doc_indices = arrays.find_runs(is_letter, offsets)
    prefix_sums = arrays.prefix_hashes(code_points[is_letter], word_offsets)

    starts = word_offsets[:-1, None]
    ends = word_offsets[1:, None]
    stem_ends = starts + _STEM_LENGTHS
    hashes = (
        prefix_sums[np.hstack([ends, np.minimum(stem_ends, ends)])]
        - prefix_sums[starts]
    )
    is_valid = np.hstack([ends > starts, stem_ends < ends])
    term_doc_indices = np.broadcast_to(doc_indices[:, None], is_valid.shape)
    return (
        hashes[is_valid],
        term_doc_indices[is_valid],
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    hashes, doc_indices, word_counts = _extract_terms(texts)
    feature_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    return _build_feature_matrix(feature_ids, doc_indices, word_counts)


def _build_feature_matrix(
    feature_ids: np.ndarray, doc_indices: np.ndarray, word_counts: np.ndarray
) -> SparseRows:
    in_vocab = feature_ids >= 0
    entries, counts = np.unique(
        doc_indices[in_vocab] << 32 | feature_ids[in_vocab], return_counts=True
    )
    rows = entries >> 32
    values = (
        np.log2(1 + counts) * (2 / (1 + word_counts[rows] / _TYPICAL_WORD_COUNT)) ** 0.4
    )
    return SparseRows(
        np.searchsorted(rows, np.arange(len(word_counts) + 1)), entries % 2**32, values
    )
