"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of tables used
to train its model. All stages except packing are row filters that preserve every input column.
Empty input produces empty output, null text is treated as empty, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from weekbeat.llm.corpus import read_documents
from weekbeat.llm.exact_dedup import drop_exact_duplicates
from weekbeat.llm.language_id import drop_unidentified
from weekbeat.llm.near_dedup import drop_near_duplicates
from weekbeat.llm.queries import language_model, packing_plan, toxicity_model
from weekbeat.llm.toxicity import drop_toxic
from weekbeat.sources.datasets import write_dataset
from weekbeat.workspace import resolve_output_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5; duplicate rows get the same result."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no trained language, regardless of ``lang``."""
    return drop_unidentified(docs, language_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID and breaking ties arbitrarily."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a Parquet dataset named after the stage, which the next stage reads.
    The packed chunks therefore reference the texts in ``near_dedup``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_dataset(stage(spark, docs, sf_dir), output_root, name)
    return docs
