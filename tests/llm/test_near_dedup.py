"""Test near-duplicate groups against a brute-force pairwise comparison of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, run_reference_sql
from tests.support.compare import assert_rows
from weekbeat.llm import near_dedup
from weekbeat.llm.near_dedup import SimilarityConfig, find_near_duplicates
from weekbeat.llm.queries import near_duplicate_groups
from weekbeat.llm.shingles import banded_signature, shingle_hashes, minhash_signatures


def shingles(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_components(texts: list[str], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted(component_ids[[i, j]])
            component_ids[component_ids == high] = low
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids.tolist()))


def compute_components(documents, width: int):
    groups = find_near_duplicates(documents, SimilarityConfig(shingle_words=width))
    return groups.select("doc_id", "n_shingles", "component_id")


def words(prefix: object, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def generate_edit_chains(seed: int) -> list[str]:
    """Generate texts by successive small edits, so many pairs are near the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(5):
        members = [words(cluster, 20 + 30 * cluster)]
        for _ in range(50):
            variant = list(rng.choice(members))
            for _ in range(rng.randint(0, 5)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = words(
                    rng.random(), rng.randint(0, 2)
                )
            members.append(variant)
        texts += map(" ".join, members)
    return rng.sample(texts, len(texts))


def generate_edited_copies(count: int) -> list[str]:
    """Generate a text and copies with up to eight edits, about half too dissimilar to match it."""
    rng = random.Random(0)
    texts = [words("original", 150)]
    while len(texts) < count:
        copy = list(texts[0])
        for _ in range(rng.randint(1, 8)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + 1] = words(rng.random(), rng.choice([0, 1, 1, 1, 1, 2]))
        texts.append(copy)
    return [" ".join(text) for text in rng.sample(texts, count)]


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of member-hub candidate pairs per iteration, before pruning."""
    counts, original_spokes = [], near_dedup._spokes

    def spy_spokes(stars, *args):
        counts.append(stars.select(F.explode("hubs")).count())
        return original_spokes(stars, *args)

    monkeypatch.setattr(near_dedup, "_spokes", spy_spokes)
    return counts


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs compared per iteration."""
    counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(candidate_pairs, *args):
        counts.append(candidate_pairs.count())
        return original_confirmed(candidate_pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    return counts


def test_groups_match_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "near_duplicate_groups")

    assert_rows(near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force_near_threshold(documents_of, width):
    texts = generate_edit_chains(width) + [text or "" for text in EDGE_CASE_TEXTS]

    groups = compute_components(documents_of(enumerate(texts)), width)

    assert_rows(groups, brute_force_components(texts, width))


def test_links_bucket_members_when_hub_is_dissimilar(documents_of, monkeypatch):
    def single_bucket_signature(*args):
        return banded_signature(*args).withField("buckets", F.expr("array(0L)"))

    monkeypatch.setattr(near_dedup, "banded_signature", single_bucket_signature)
    monkeypatch.setattr(near_dedup, "_HUB_GROWTH", 2)
    texts = generate_edit_chains(7)

    assert_rows(
        compute_components(documents_of(enumerate(texts)), 2),
        brute_force_components(texts, 2),
    )


def test_jaccard_threshold_is_inclusive_at_80_percent(documents_of):
    texts = [words("a", 100), words("a", 80), words("b", 100), words("b", 79)]

    groups = compute_components(documents_of(enumerate(map(" ".join, texts))), 1)

    assert_rows(groups, [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)])


def test_large_clusters_and_shared_boilerplate_need_few_comparisons(
    documents_of, comparisons
):
    cluster = [[*words("copy", 60), f"own{i}"] for i in range(2000)]
    templated = [words("template", 60) + words(i, 12) for i in range(2000)]
    texts = map(" ".join, cluster + templated + cluster[:1] * 2000)

    groups = compute_components(documents_of(enumerate(texts)), 2)

    counts = groups.selectExpr(
        "count_if(component_id = 0)", "count(DISTINCT component_id)"
    )
    assert_rows(counts, [(4000, 2001)])
    assert sum(comparisons) < 10 * 4000


def test_candidate_pairs_scale_linearly_with_cluster_size(documents_of, meetings):
    small = generate_edited_copies(200)
    large = generate_edited_copies(1000)

    assert_rows(
        compute_components(documents_of(enumerate(small)), 5),
        brute_force_components(small, 5),
    )
    small_pair_count = sum(meetings)
    compute_components(documents_of(enumerate(large)), 5)
    large_pair_count = sum(meetings) - small_pair_count

    assert large_pair_count < 7 * small_pair_count
    assert large_pair_count < 80 * len(large)


def test_document_links_to_cluster_through_single_outlier(documents_of):
    rng = random.Random(0)
    original = words("original", 100)
    texts = [original] + [[*original[1:], f"close{i}"] for i in range(40)]
    for i in range(40):
        shared_words = rng.sample(original, 85)
        texts += [
            shared_words + words(f"far{i}", 5),
            shared_words + words(f"farther{i}", 15),
        ]

    groups = compute_components(documents_of(enumerate(map(" ".join, texts))), 1)

    assert_rows(groups, [(doc_id, len(text), 0) for doc_id, text in enumerate(texts)])


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_match_rate_estimates_jaccard_similarity(size):
    pairs = [
        (words(pair_id, size), words(pair_id, size * 3 // 5)) for pair_id in range(40)
    ]
    texts = pa.array(" ".join(tokens) for pair in pairs for tokens in pair)

    signatures = minhash_signatures(*shingle_hashes(texts, 1), len(texts), 240)

    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.03)
    assert not (signatures[:-2] == signatures[2:]).any()
