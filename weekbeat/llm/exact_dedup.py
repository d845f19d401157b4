"""Exact deduplication using a minimal perfect hash over the digests of historical documents.

Texts are duplicates if they are identical after ASCII lowercasing. Digest matches are only
candidates: each is verified byte for byte against the canonical row before it is marked duplicate.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.llm import arrays
from weekbeat.llm.corpus import (
    LOCATOR_TYPE,
    located_rows,
    located_texts,
    locator,
    lower_ascii,
    sha256,
    whole_text,
)
from weekbeat.llm.perfect_hash import build_levels, find_slots
from weekbeat.operators.joins import join_lookup
from weekbeat.sources.datasets import read_dataset, write_dataset
from weekbeat.workspace import release_materialized, materialize

DIGESTS_PER_SHARD = 2**14
INDEX_DATASET = "digest_index"

_DIGEST_WORDS = 4
_LOCATOR_ARROW_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SHARD_SCHEMA = f"shard int, shard_count int, levels binary, digests binary, winners array<{LOCATOR_TYPE}>"


@dataclass(frozen=True)
class DigestIndex:
    """Index from each distinct digest in ``history`` to its canonical (highest-id) locator.

    Digests are hash-partitioned into shards of bounded size. Each shard is one row holding a
    perfect hash, plus the full digests and canonical locators (``winners``) in slot order.
    """

    history: DataFrame
    shards: DataFrame

    @classmethod
    def build(cls, history: DataFrame, shard_digests: int = DIGESTS_PER_SHARD) -> Self:
        """Build an index over all documents in ``history``."""
        shard_count = history.count() // shard_digests + 1

        def build_shard(rows: pa.Table) -> pa.Table:
            digests = _digest_words(rows)
            levels = build_levels(digests)
            slot_order = np.argsort(find_slots(levels, len(digests), digests))
            canonical = (
                rows["winner"]
                .combine_chunks()
                .take(slot_order)
                .cast(_LOCATOR_ARROW_TYPE)
            )
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    "shard_count": pa.array([shard_count], pa.int32()),
                    "levels": [levels],
                    "digests": [digests[slot_order].tobytes()],
                    "winners": pa.ListArray.from_arrays([0, len(canonical)], canonical),
                }
            )

        canonical = _select_canonical_locators(
            history.select(locator(), _text_digest()), "digest"
        )
        sharded = canonical.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
        return cls(
            history, materialize(sharded.applyInArrow(build_shard, _SHARD_SCHEMA))
        )

    @classmethod
    def load(cls, history: DataFrame, index_dir: str) -> Self:
        """Load the saved index of ``history`` from ``index_dir``."""
        return cls(
            history,
            read_dataset(history.sparkSession, index_dir, INDEX_DATASET, _SHARD_SCHEMA),
        )

    def save(self, index_dir: str) -> None:
        """Write the index as the ``digest_index`` dataset for reuse in later runs."""
        write_dataset(self.shards, index_dir, INDEX_DATASET)

    def look_up(self, digests: DataFrame, max_digests: int) -> DataFrame:
        """Return indexed ``digests`` with their ``winner``, given at most ``max_digests`` keys."""
        shard_count = self.shards.agg(F.max("shard_count")).first()[0] or 1
        # Salt the queries and replicate the shards when queries far outnumber indexed digests.
        num_salts = max(1, math.ceil(max_digests / shard_count / DIGESTS_PER_SHARD))
        salt = F.pmod(F.hash("digest"), num_salts).alias("lane")
        queries = digests.select("digest", _shard_id(shard_count).alias("shard"), salt)
        replicas = self.shards.withColumn(
            "lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        cogrouped = queries.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            _lookup_in_shard, f"digest binary, winner {LOCATOR_TYPE}"
        )


def find_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per row.

    Texts found in the index map to the canonical historical document. All other texts are
    deduplicated among themselves, keeping the highest id per group; null ids sort lowest.
    ``group_size`` counts only rows of ``documents``. Only one of any fully identical rows is kept.

    If no index is given, one is built from the upper half of the id range, so the highest id is
    kept in every group.
    """
    temp_index = None if index else DigestIndex.build(_filter_upper_id_range(documents))
    index = index or temp_index
    row_id = F.monotonically_increasing_id().alias("row")
    keys = materialize(documents.select(locator(), _text_digest(), row_id))

    distinct = _select_canonical_locators(keys, "digest").withColumnRenamed(
        "winner", "newcomer"
    )
    canonical = distinct.join(index.look_up(distinct, keys.count()), "digest", "left")
    canonical = canonical.select(
        "digest", F.coalesce("winner", "newcomer").alias("winner")
    )
    candidates = materialize(join_lookup(keys, canonical, ["digest"]))

    all_texts = documents.select("doc_id", "text").union(
        index.history.select("doc_id", "text")
    )
    verified = join_lookup(
        candidates,
        _resolve_digest_collisions(candidates, all_texts),
        ["locator"],
        "left",
    )
    verified = verified.withColumn("winner", F.coalesce("corrected", "winner"))
    release_materialized(keys, *([temp_index.shards] if temp_index else []))

    group_stats = verified.groupBy("winner").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min(if(locator = winner, row, NULL)) AS kept_row"),
    )
    return join_lookup(verified, group_stats, ["winner"]).selectExpr(
        "locator.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row <=> kept_row AS kept",
        "digest",
        "locator",
    )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return located_rows(
        documents, find_exact_duplicates(documents, index).filter("kept")
    )


def _text_digest() -> Column:
    return sha256(lower_ascii(whole_text())).alias("digest")


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), shard_count).cast("int")


def _select_canonical_locators(keys: DataFrame, *group_cols: str) -> DataFrame:
    return keys.groupBy(*group_cols).agg(F.max("locator").alias("winner"))


def _filter_upper_id_range(documents: DataFrame) -> DataFrame:
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    return documents.filter(F.col("doc_id") >= ((min_id or 0) + (max_id or 0)) // 2)


def _digest_words(rows: pa.Table) -> np.ndarray:
    data, _ = arrays.flatten_bytes(rows["digest"].combine_chunks())
    return data.view(np.uint64).reshape(-1, _DIGEST_WORDS)


def _lookup_in_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Probe one shard, comparing full digests because unindexed keys can also hash to a slot."""
    canonical = shard["winners"].combine_chunks().flatten()
    matches = slots = np.arange(0)
    if len(asked) and len(canonical):
        digests = _digest_words(asked)
        stored = np.frombuffer(shard["digests"][0].as_py(), np.uint64).reshape(
            -1, _DIGEST_WORDS
        )
        slots = find_slots(shard["levels"][0].as_py(), len(canonical), digests)
        matches = np.flatnonzero((stored[slots] == digests).all(axis=1))
    return pa.table(
        {
            "digest": asked["digest"].take(matches),
            "winner": canonical.take(slots[matches]),
        }
    )


def _resolve_digest_collisions(
    candidates: DataFrame, all_texts: DataFrame
) -> DataFrame:
    """Find locators whose text differs from their canonical row's and regroup them by full text."""
    duplicates = candidates.filter("locator != winner").select("locator", "winner")
    locators = duplicates.select(
        F.explode(F.array("locator", "winner")).alias("locator")
    )
    texts = located_texts(all_texts, locators).withColumn(
        "text", lower_ascii(F.col("text"))
    )
    texts = materialize(texts)

    text_pairs = join_lookup(duplicates.distinct(), texts, ["locator"])
    text_pairs = join_lookup(
        text_pairs, texts.toDF("winner", "winner_text"), ["winner"], "left"
    )
    collisions = materialize(
        text_pairs.filter("NOT text <=> winner_text").select("locator", "text")
    )
    release_materialized(texts)
    regrouped = join_lookup(
        collisions, _select_canonical_locators(collisions, "text"), ["text"]
    )
    return regrouped.selectExpr("locator", "winner AS corrected")
