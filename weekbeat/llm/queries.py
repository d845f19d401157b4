"""Queries that apply the corpus operators to the full ``documents`` table in a data directory.

Documents are split into folds by id, and models are trained on only some of them. ``held_out``
flags the remaining folds, which can be used to measure accuracy.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.llm.byte_bpe import round_trip_documents
from weekbeat.llm.corpus import read_documents, read_labels
from weekbeat.llm.exact_dedup import find_exact_duplicates
from weekbeat.llm.fingerprints import entropy_ranks, fingerprint_documents
from weekbeat.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from weekbeat.llm.license_scan import scan_licenses
from weekbeat.llm.near_dedup import SimilarityConfig, find_near_duplicates
from weekbeat.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from weekbeat.llm.quality import score_quality
from weekbeat.llm.token_counts import count_tokens
from weekbeat.llm.tokens import ID_BYTES, LibraryTokenizer, vocabulary_path
from weekbeat.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from weekbeat.workspace import resolve_output_dir

EOS_TOKEN_ID = 1
TOKEN_LIMIT = 512


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text, its source and its section of that source.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = read_documents(spark, data_dir)
    labels = _training_labels(spark, data_dir)
    scores = score_quality(documents, labels, F.col("source"), F.col("lang"))
    return _with_holdout_flag(scores, _is_label_holdout())


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labeled training documents."""
    return fit_toxicity_model(
        read_documents(spark, data_dir), _training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _with_holdout_flag(scores, _is_label_holdout())


def bpe_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return round_trip_documents(read_documents(spark, data_dir), ranks_path).selectExpr(
        "doc_id",
        f"octet_length(ids) div {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the training folds, using ``lang`` as the label."""
    return fit_language_model(
        read_documents(spark, data_dir).filter(~_is_language_holdout())
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    predictions = identify_languages(
        read_documents(spark, data_dir), language_model(spark, data_dir)
    )
    return _with_holdout_flag(predictions, _is_language_holdout())


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licenses and where it mentions the three most common families."""
    scans = scan_licenses(read_documents(spark, data_dir))
    return scans.withColumn(
        "base", F.expr("filter(detections, each -> each.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token ids."""
    pieces = _tokenize_into_pieces(documents, tokenizer_dir)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed training sequences with their token ids and document start offsets."""
    return assemble_sequences(
        pack_pieces(
            _tokenize_into_pieces(read_documents(spark, data_dir), tokenizer_dir)
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest, ranking entropy values by table-wide rarity."""
    documents = read_documents(spark, data_dir)
    return fingerprint_documents(documents, entropy_ranks(documents))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count every document's tokens. Runs with the same ``cache_dir`` reuse cached counts."""
    tokenizer = LibraryTokenizer(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    documents = read_documents(spark, data_dir)
    counts = count_tokens(documents, tokenizer, resolve_output_dir(spark, cache_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest", "locator"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id kept"
    )


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference query ``<name>.sql``, independent of the operator's algorithm."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _tokenize_into_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = LibraryTokenizer(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    return split_into_pieces(documents, tokenizer, EOS_TOKEN_ID)


def _fold_id(fold_count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % fold_count


def _is_label_holdout() -> Column:
    return _fold_id(5) == 0


def _is_language_holdout() -> Column:
    return _fold_id(4) == 2


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).filter(~_is_label_holdout())


def _with_holdout_flag(results: DataFrame, is_holdout: Column) -> DataFrame:
    """Add ``held_out``. Documents with a null id are in neither the training nor holdout set."""
    holdout_flag = F.coalesce(is_holdout, F.lit(False)).alias("held_out")
    return results.select("doc_id", holdout_flag, *results.drop("doc_id").columns)
