"""Read documents and join key-only results back to their full rows."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.text import ascii_lower
from weekbeat.sources.tables import table_path

LOCATOR_TYPE = "struct<doc_id:bigint,text_hash:bigint>"

# Maximum number of 64-bit words in the bitmap that prefilters documents before the text shuffle.
_SCREEN_WORDS = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0/1."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Like ``ascii_lower``, but much faster on long texts that are all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lower(text))


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


def constant(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def locator() -> Column:
    """Build a composite document key that tolerates null or reused ids; sorts by id, nulls first."""
    # Match the stored locator type exactly so that joins can reuse the preceding shuffle.
    return (
        F.struct("doc_id", F.xxhash64(whole_text())).cast(LOCATOR_TYPE).alias("locator")
    )


def located_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one ``locator`` and ``text`` row for each distinct locator in ``wanted``.

    A fixed-size bitmap of the requested ids filters out most other texts before the shuffle.
    False positives increase with the number of ids, but the final semi join keeps the result exact.
    """

    def build_bitmap_columns(id_col: str) -> tuple[Column, Column]:
        id_hash = F.xxhash64(F.col(id_col).cast("bigint"))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(id_hash, 6), _SCREEN_WORDS).alias("word"), bit.alias(
            "bit"
        )

    bitmap = (
        wanted.select(*build_bitmap_columns("locator.doc_id"))
        .groupBy("word")
        .agg(F.expr("bit_or(bit) bits"))
    )
    candidates = documents.select("doc_id", "text", *build_bitmap_columns("doc_id"))
    candidates = candidates.join(F.broadcast(bitmap), "word").filter("bits & bit != 0")
    texts = candidates.select(locator(), whole_text().alias("text")).dropDuplicates(
        ["locator"]
    )
    return texts.join(wanted, "locator", "left_semi")


def located_rows(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each distinct locator in ``wanted``."""
    rows = documents.select(locator(), F.struct("*").alias("row")).dropDuplicates(
        ["locator"]
    )
    return rows.join(wanted, "locator", "left_semi").select("row.*")


def majority_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return the majority 0/1 ``label`` in column ``name`` per ``doc_id``; ties resolve to 1."""
    valid_labels = labels.select("doc_id", F.col(name).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.expr("int(avg(label) >= 0.5) AS label"))
