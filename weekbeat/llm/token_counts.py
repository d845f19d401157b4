"""Token counts, cached by text digest and tokenizer version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.llm.corpus import located_texts, locator, sha256, whole_text
from weekbeat.llm.tokens import LibraryTokenizer
from weekbeat.operators.joins import join_lookup
from weekbeat.sources.datasets import read_dataset
from weekbeat.workspace import release_materialized, materialize

CACHE_DATASET = "token_counts"


def count_tokens(
    documents: DataFrame, tokenizer: LibraryTokenizer, cache_dir: str
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8) and ``n_tokens`` per ``doc_id``; both are 0 if there is no text.

    The ``token_counts`` dataset in ``cache_dir`` caches counts by the digests of the tokenizer
    version and the normalised text. Only distinct cache misses are tokenized, and their counts
    are appended to the cache. Normalisation is limited to ``whole_text``, because case and
    whitespace affect the count. Duplicate entries from concurrent runs are harmless.
    """
    spark, text = documents.sparkSession, whole_text()
    digest = sha256(text).alias("content_digest")
    n_bytes = F.octet_length(text).cast("bigint").alias("n_bytes")
    doc_digests = materialize(documents.select(locator(), digest, n_bytes))

    # Partition by tokenizer version so that a run reads only its own tokenizer's counts.
    partition = f"{CACHE_DATASET}/tokenizer_digest={tokenizer.version}"
    unique_digests = doc_digests.groupBy("content_digest").agg(
        F.min("locator").alias("locator")
    )
    cached = _read_cached_counts(spark, cache_dir, partition)
    misses = materialize(
        unique_digests.join(cached, "content_digest", "left_anti").select("locator")
    )
    if not misses.isEmpty():
        texts = located_texts(documents, misses)
        with_counts = texts.select(
            digest, tokenizer.count(F.col("text")).alias("n_tokens")
        )
        with_counts.write.parquet(f"{cache_dir}/{partition}", mode="append")
    release_materialized(misses)

    counts = _read_cached_counts(spark, cache_dir, partition).distinct()
    with_counts = join_lookup(doc_digests, counts, ["content_digest"])
    return with_counts.select("locator.doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, partition: str
) -> DataFrame:
    return read_dataset(
        spark, cache_dir, partition, "content_digest binary, n_tokens bigint"
    )
