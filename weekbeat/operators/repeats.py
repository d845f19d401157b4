"""Separate the few rows with possibly duplicate keys from those that need no deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.operators.joins import BROADCAST_BYTES, join_lookup, materialize_with_size


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a unique key or a null key column, and duplicate candidates.

    Only key hashes are counted. Duplicate hashes are broadcast if small enough and otherwise use
    a shuffle hash join, so the rows are never sorted.
    """
    has_complete_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    # Salt keys that contain nulls with a hash of the full row to avoid skew.
    hashed = rows.withColumn(
        "key_hash", F.xxhash64(*keys, F.when(~has_complete_key, F.xxhash64("*")))
    )
    hash_counts = (
        rows.filter(has_complete_key)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
    )
    duplicate_hashes, size_bytes = materialize_with_size(
        hash_counts.filter("count > 1").select("key_hash")
    )
    duplicate_hashes = duplicate_hashes.hint(
        "broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash"
    )

    flagged = join_lookup(
        hashed, duplicate_hashes.withColumn("recurs", F.lit(True)), ["key_hash"], "left"
    )
    # No part of this predicate can be pushed below the join, so both results share its shuffle.
    is_candidate = F.col("recurs").eqNullSafe(has_complete_key)
    return flagged.filter(~is_candidate).select(*rows.columns), flagged.filter(
        is_candidate
    ).select(*rows.columns)
