"""Language identification by the character n-gram model with the lowest cross-entropy.

A tenth of the labelled texts is held out for calibration. Their entropy under the correct model
sets the rejection threshold, and their log loss selects the temperature that scales the score.
Languages with too few texts for a holdout set are trained on all of them and calibrated by
cross-validation instead.
"""

import math
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.llm import arrays
from weekbeat.llm.batches import LARGE_CHUNK_BYTES, apply_in_chunks
from weekbeat.llm.corpus import constant, whole_text
from weekbeat.llm.kneser_ney import (
    CharacterModel,
    cross_entropies,
    fit_character_models,
)
from weekbeat.operators.joins import materialize_lookup
from weekbeat.sources.datasets import write_dataset
from weekbeat.workspace import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 4
FALSE_REJECTION_RATE = 0.001
MODEL_DATASET = "language_model"

_CALIBRATION_FOLDS = 10
_MIN_TEXTS_FOR_HOLDOUT = 50
_VALIDATION_FOLDS = 5
# Small samples underestimate the tail, so thresholds add this margin divided by sqrt(sample size).
_ENTROPY_MARGIN_BITS = 4.0
# Tolerance for the extra noise in a short text's entropy, in standard deviations.
_NUM_DEVIATIONS = 4
# An unseen letter costs over 16 bits, so a text above this entropy contains many of them.
_MAX_ENTROPY_BITS = 12.0
_TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128, 256)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, entropy double, rejected boolean, "
    "characters bigint, entropies array<double>"
)
_MODEL_SCHEMA = pa.schema(
    {"lang": pa.string(), "hash": pa.int64(), "order": pa.int64()}
    | dict.fromkeys(
        ("own", "passed", "limit", "leeway", "characters", "temperature"), pa.float64()
    )
)


@dataclass(frozen=True)
class EntropyThreshold:
    """Maximum entropy, in bits per character, for texts of length ``characters`` or more.

    A shorter text's entropy is averaged over fewer characters and has higher variance. At a quarter
    of that length it may exceed ``limit`` by ``leeway``, and at a ninth by twice as much.
    """

    limit: float = _MAX_ENTROPY_BITS
    leeway: float = 0.0
    characters: float = 1.0

    @classmethod
    def fit(cls, hist: pa.Table, false_rejection_rate: float) -> Self:
        """Fit to the ``count`` of held-out in-language texts by ``entropy`` and ``characters``."""
        bits, lengths, counts = (
            hist[key].to_numpy() for key in ("entropy", "characters", "count")
        )

        def quantile(values: np.ndarray, q: float) -> float:
            return float(np.quantile(values, q, weights=counts, method="inverted_cdf"))

        median_bits = quantile(bits, 0.5)
        median_length = quantile(lengths, 0.5)
        scale = _short_text_scale(lengths, median_length)
        # Use the median absolute deviation, as a few repetitive texts would inflate the variance.
        tolerance = (
            _NUM_DEVIATIONS * quantile(abs(bits - median_bits) / scale, 0.5) / 0.6745
        )
        tail = quantile(bits - tolerance * (scale - 1), 1 - false_rejection_rate)
        return cls(
            tail + _ENTROPY_MARGIN_BITS / math.sqrt(counts.sum()),
            tolerance,
            median_length,
        )

    def at(self, lengths: np.ndarray) -> np.ndarray:
        """Return the threshold for each text length."""
        adjustment = self.leeway * (_short_text_scale(lengths, self.characters) - 1)
        return np.minimum(self.limit + adjustment, _MAX_ENTROPY_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their entropy thresholds for rejection."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, EntropyThreshold] = field(default_factory=dict)
    temperature: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the model saved in ``directory``, raising an error if there is none."""
        table = spark.read.parquet(f"{directory}/{MODEL_DATASET}").toArrow()
        if not len(table):
            return cls(ORDER, {})
        models, thresholds = {}, {}
        # A model saved with only ``limit`` applies the same threshold at every text length.
        threshold_cols = vars(EntropyThreshold()).keys() & table.column_names
        for lang in sorted(pc.unique(table["lang"]).to_pylist()):
            rows = table.filter(pc.field("lang") == lang)
            models[lang] = CharacterModel.from_table(rows)
            thresholds[lang] = EntropyThreshold(
                **{c: rows[c][0].as_py() for c in threshold_cols}
            )
        return cls(
            table["order"][0].as_py(),
            models,
            thresholds,
            table["temperature"][0].as_py(),
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save as the ``language_model`` dataset so later documents are scored consistently."""
        shared_params = {"order": self.order, "temperature": self.temperature}
        tables = [_MODEL_SCHEMA.empty_table()]
        for lang, model in self.models.items():
            table = model.to_table()
            threshold = self.limits.get(lang, EntropyThreshold())
            for column, value in {
                "lang": lang,
                **vars(threshold),
                **shared_params,
            }.items():
                table = table.append_column(column, pa.repeat(value, len(table)))
            tables.append(table.select(_MODEL_SCHEMA.names).cast(_MODEL_SCHEMA))
        model_df = spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
        write_dataset(model_df, directory, MODEL_DATASET)

    def verdict(self, text: Column) -> Column:
        """Return a struct of the ``identify_languages`` predictions and per-model ``entropies``."""
        return apply_in_chunks(
            self._verdicts, _PREDICTION_SCHEMA, text, most_bytes=LARGE_CHUNK_BYTES
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        languages = list(self.models) or [UNDETERMINED]
        bits, lengths = cross_entropies(list(self.models.values()), self.order, texts)
        bits = bits if self.models else np.zeros((len(texts), 1))
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        odds = np.exp2((min_bits[:, None] - bits) * lengths[:, None] / self.temperature)
        thresholds = np.array(
            [
                self.limits.get(lang, EntropyThreshold()).at(lengths)
                for lang in languages
            ]
        )
        labels = pa.array([*languages, UNDETERMINED])
        return arrays.record(
            lang_pred=labels.take(np.where(is_empty, len(languages), best_index)),
            score=np.where(is_empty | (not self.models), 0, 1 / odds.sum(axis=1)),
            entropy=pa.array(min_bits, mask=is_empty | (not self.models)),
            rejected=is_empty
            | (min_bits > thresholds[best_index, np.arange(len(texts))]),
            characters=lengths,
            entropies=arrays.unflatten_lists(
                bits.ravel(), np.arange(len(texts) + 1) * len(languages)
            ),
        )


def fit_language_model(
    documents: DataFrame,
    *,
    order: int = ORDER,
    most_grams: int | None = None,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Fit and calibrate a model on all documents with a non-null ``lang``.

    All n-grams are kept unless ``most_grams`` caps the model size. About ``false_rejection_rate``
    of the texts in a known language are rejected. A language without enough data to fit its own
    threshold, such as one with a single text, uses the threshold pooled over the other languages.
    Thresholds are capped at 12 bits per character.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    is_sampled = F.pmod(F.xxhash64("doc_id", whole_text()), _CALIBRATION_FOLDS) == 0
    examples = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        whole_text().alias("text"),
        is_sampled.alias("drawn"),
    )
    with scratch_scope():
        has_holdout = F.count_if("drawn") >= _MIN_TEXTS_FOR_HOLDOUT
        lang_flags = materialize_lookup(
            examples.groupBy("lang").agg(has_holdout.alias("spares"))
        )
        examples = examples.join(lang_flags, "lang")
        held_out = F.col("drawn") & F.col("spares")
        train_df = examples.filter(~held_out).select("lang", "text")
        model = LanguageModel(order, fit_character_models(train_df, order, most_grams))
        val_df = examples.filter(held_out).selectExpr(
            "lang", "text", "drawn", "double(NULL) apart"
        )
        if not lang_flags.filter("NOT spares").isEmpty():
            out_of_fold_df = _out_of_fold_entropies(
                examples.filter("NOT spares"), order, most_grams
            )
            val_df = val_df.unionByName(out_of_fold_df)
        return _calibrate_model(model, val_df, false_rejection_rate)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred``, ``score``, ``entropy`` and ``rejected`` for each ``doc_id``.

    The prediction is the language with the lowest cross-entropy, with ties broken alphabetically,
    and the score is its probability among the known languages. A text is rejected if its entropy
    exceeds that language's threshold. A text without letters is ``und``, scores 0 and is rejected.
    With an empty model, all texts are ``und`` but only those without letters are rejected.
    """
    predictions = documents.select(
        "doc_id", model.verdict(whole_text()).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*").drop("characters", "entropies")


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, keeping all columns."""
    return documents.filter(~model.verdict(whole_text())["rejected"])


def _out_of_fold_entropies(
    examples: DataFrame, order: int, most_grams: int | None
) -> DataFrame:
    """Deduplicate texts and add ``apart``, their entropy under a model fit on the other folds."""
    lang_window = Window.partitionBy("lang")
    num_folds = F.least(F.count("*").over(lang_window), F.lit(_VALIDATION_FOLDS))
    row_number = F.row_number().over(lang_window.orderBy(F.xxhash64("text"), "text"))
    texts = examples.groupBy("lang", "text").agg(F.max("drawn").alias("drawn"))
    texts = materialize(
        texts.withColumns({"folds": num_folds, "fold": row_number % num_folds})
    )
    other_folds = F.expr("explode(array_remove(sequence(0, folds - 1), fold))")
    model_key = F.concat_ws(" ", "fold", "lang")
    train_df = texts.withColumn("fold", other_folds).select(
        model_key.alias("lang"), "text"
    )
    models = fit_character_models(train_df, order, most_grams)

    def compute_entropies(keys: pa.Array, chunk: pa.Array) -> pa.Array:
        bits = np.full(len(chunk), np.nan)
        for key in models.keys() & pc.unique(keys).to_pylist():
            indices = np.flatnonzero(pc.equal(keys, key))
            bits[indices] = cross_entropies([models[key]], order, chunk.take(indices))[
                0
            ][:, 0]
        return pa.array(bits, mask=np.isnan(bits))

    entropy = apply_in_chunks(compute_entropies, "double", model_key, F.col("text"))
    return materialize(
        texts.select("lang", "text", "drawn", entropy.alias("apart"))
    ).dropna()


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    languages = constant(list(model.models), "array<string>")
    examples = examples.filter(F.array_contains(languages, F.col("lang")))
    scored = examples.withColumn("verdict", model.verdict(F.col("text")))
    label_index = (F.array_position(languages, F.col("lang")) - 1).cast("int")
    scored = scored.select(
        "lang", "drawn", "apart", label_index.alias("own"), "verdict.*"
    )
    val_entropies = F.expr(
        "transform(entropies, (bits, n) -> if(n = own, nvl(apart, bits), bits))"
    )
    scored = scored.withColumn("entropies", val_entropies).withColumns(
        {"entropy": F.array_min("entropies"), "true_entropy": F.get("entropies", "own")}
    )

    def log_loss(temperature: int) -> Column:
        scale = f"characters / {temperature}"
        odds = f"aggregate(entropies, 0D, (sum, bits) -> sum + pow(2, (entropy - bits) * {scale}))"
        return F.expr(f"nvl(sum(log2({odds}) + (true_entropy - entropy) * {scale}), 0)")

    # Filtering before materializing would score every text twice and leave a second Python worker.
    scored = materialize(scored).filter("characters > 0")
    losses = np.round(
        scored.filter("drawn").agg(*map(log_loss, _TEMPERATURES)).first(), 6
    )
    # Round to bound the number of distinct values that an exact quantile has to hold in memory.
    correct_df = scored.filter("true_entropy <= entropy").selectExpr(
        "lang",
        "round(entropy, 2) entropy",
        "pow(2, round(log2(characters), 1)) characters",
    )
    hist = correct_df.groupBy(correct_df.columns).count().toArrow()
    hist = hist.sort_by([(name, "ascending") for name in correct_df.columns])
    pooled = (
        EntropyThreshold.fit(hist, false_rejection_rate)
        if len(hist)
        else EntropyThreshold()
    )
    thresholds = dict.fromkeys(model.models, pooled) | {
        lang: EntropyThreshold.fit(
            hist.filter(pc.field("lang") == lang), false_rejection_rate
        )
        for lang in pc.unique(hist["lang"]).to_pylist()
    }
    return replace(
        model, limits=thresholds, temperature=_TEMPERATURES[np.argmin(losses)]
    )


def _short_text_scale(lengths: np.ndarray, reference_length: float) -> np.ndarray:
    return np.sqrt(np.maximum(reference_length / np.maximum(lengths, 1), 1))
