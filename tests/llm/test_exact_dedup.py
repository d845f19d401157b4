"""Tests for exact deduplication, using SQL grouping by text as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import run_reference_sql
from tests.support.compare import assert_rows
from weekbeat.llm import exact_dedup
from weekbeat.llm.corpus import sha256
from weekbeat.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from weekbeat.llm.perfect_hash import build_levels, find_slots
from weekbeat.llm.queries import exact_duplicate_groups

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "exact_duplicate_groups")

    assert_rows(exact_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("members", [0, 1, 2, 7, 20_000])
def test_builds_minimal_perfect_hash(members):
    keys = np.zeros((members + 500, 4), np.uint64)
    keys[:, 3] = np.arange(len(keys))

    levels = build_levels(keys[:members])
    slots = find_slots(levels, members, keys)

    assert sorted(slots[:members]) == list(range(members))
    assert all(-1 <= slot < members for slot in slots[members:])
    assert 8 * len(levels) <= 3.5 * members + 64


def test_dedup_ignores_only_ascii_case_and_treats_null_as_empty(documents_of):
    documents = documents_of(
        enumerate(["Straße É", "sTRAßE É", "straße é", None, "", " "])
    )

    assert_rows(
        find_exact_duplicates(documents).select("doc_id", "keep_id"),
        [(0, 1), (1, 1), (2, 2), (3, 4), (4, 4), (5, 5)],
    )


def test_saved_index_takes_precedence_and_new_texts_dedup_within_batch(
    documents_of, output_dir
):
    history_df = documents_of((doc_id, f"old {doc_id % 100}") for doc_id in range(200))
    DigestIndex.build(history_df, shard_digests=16).save(output_dir)
    index = DigestIndex.load(history_df, output_dir)
    batch_df = documents_of(enumerate(["OLD 7", "old 7", "new", "NEW", "rare"], 900))

    result_df = find_exact_duplicates(batch_df, index).select(*DEDUP_COLUMNS)

    assert index.shards.count() > 8
    assert_rows(
        result_df,
        [
            (900, 107, 2, False),
            (901, 107, 2, False),
            (902, 903, 2, False),
            (903, 903, 2, True),
            (904, 904, 1, True),
        ],
    )


def test_hash_collisions_are_resolved_by_byte_comparison(documents_of, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "sha256", lambda text: sha256(F.length(text).cast("string"))
    )
    documents = documents_of(enumerate(["aa", "bb", "AA", "cc", "bb", "ddd", "cc"]))

    assert_rows(
        find_exact_duplicates(documents).select("doc_id", "keep_id", "group_size"),
        [(0, 2, 2), (1, 4, 2), (2, 2, 2), (3, 6, 2), (4, 4, 2), (5, 5, 1), (6, 6, 2)],
    )


def test_deduplicates_skewed_batch_much_larger_than_index(spark, documents_of):
    index = DigestIndex.build(documents_of([(-1, "text 1"), (-2, "text 50000")]))
    text_expr = "if(id % 3 = 0, 'same', 'text ' || id) AS text"
    batch_df = spark.range(60_000).selectExpr("id AS doc_id", text_expr)

    deduplicated_df = drop_exact_duplicates(batch_df, index)

    assert_rows(
        deduplicated_df.selectExpr("count(*)", "max(if(text = 'same', doc_id, NULL))"),
        [(39_999, 59_997)],
    )
