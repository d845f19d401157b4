"""Tests for similarity digests, using directly computed entropies and texts with known overlap."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, read_texts
from tests.support.compare import assert_rows
from weekbeat.llm.corpus import read_documents
from weekbeat.llm.fingerprints import (
    ENTROPY_CLASSES,
    WINDOW_BYTES,
    compare_texts,
    digests,
    entropy_classes,
    entropy_ranks,
    fingerprint_documents,
    likeness,
)


@pytest.fixture(scope="module")
def ranks(spark, sample_dir) -> list[int]:
    return entropy_ranks(read_documents(spark, sample_dir))


def classes_of(text: str) -> np.ndarray:
    return entropy_classes(np.frombuffer(text.encode(), np.uint8))


def test_rolling_entropy_matches_per_window_entropy():
    text = generate_text(0, 100) + "a" * 50 + "".join(map(chr, range(32, 127)))

    def compute_entropy(window: str) -> float:
        probabilities = [count / WINDOW_BYTES for count in Counter(window).values()]
        return -sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)

    windows = [
        text[start : start + WINDOW_BYTES]
        for start in range(len(text) - WINDOW_BYTES + 1)
    ]
    expected = [compute_entropy(window) * (ENTROPY_CLASSES - 1) for window in windows]
    assert classes_of(text) == pytest.approx(expected, abs=1.1)


def test_entropy_classes_are_ranked_by_corpus_frequency(documents_of):
    texts = [generate_text(seed, 300) for seed in range(20)] + ["z" * 9000]
    counts = np.bincount(
        np.concatenate([*map(classes_of, texts)]), minlength=ENTROPY_CLASSES
    )

    classes_by_rank = np.argsort(entropy_ranks(documents_of(enumerate(texts))))

    assert (
        counts[classes_by_rank].tolist() == sorted(counts) and classes_by_rank[-1] == 0
    )


def test_batch_fingerprints_match_single_document_digests(spark, corpus_dir):
    documents = read_documents(spark, corpus_dir)
    ranks = entropy_ranks(documents)
    texts = read_texts(corpus_dir)
    digest_by_text = {
        text: digests(pa.array([text]), ranks)[0].as_py() for _, text in texts
    }

    fingerprints = fingerprint_documents(documents, ranks)

    assert_rows(
        fingerprints, [(doc_id, digest_by_text[text]) for doc_id, text in texts]
    )
    assert all(bool(text) == bool(digest) for text, digest in digest_by_text.items())


@pytest.mark.parametrize("words", [300, 100_000])
def test_similarity_approximates_text_overlap(spark, ranks, words):
    text = generate_text("one", words)
    other_text = generate_text("other", words)
    offsets = {
        overlap: int(overlap * len(text)) for overlap in (0.0, 0.25, 0.5, 0.75, 1.0)
    }
    rows = [
        (overlap, text, text[:offset] + other_text[offset : len(text)])
        for overlap, offset in offsets.items()
    ]
    pairs = spark.createDataFrame(rows, "share double, text string, edited string")

    similarity_df = pairs.select(
        "share", compare_texts("text", ["edited"], ranks)["likeness"][0]
    )

    assert all(
        score == pytest.approx(overlap, abs=0.1)
        for overlap, score in similarity_df.collect()
    )


def test_similarity_detects_reordered_passages_and_appended_text(spark, ranks):
    first = generate_text("first", 5000)
    second = generate_text("second", 5000)
    texts = [
        first + second,
        second + first,
        first + second + generate_text("tail", 20),
        "",
        "short",
    ]
    base, swapped, extended, empty, short = digests(pa.array(texts), ranks).to_pylist()
    rows = [
        (base, swapped),
        (swapped, base),
        (base, extended),
        (base, short),
        (base, None),
    ]
    pairs = spark.createDataFrame(
        [*rows, (empty, None), (short, short)], "a binary, b binary"
    )

    scores = [
        row[0] for row in pairs.select(likeness(F.col("a"), F.col("b"))).collect()
    ]

    assert scores[0] == pytest.approx(scores[1]) and 0.5 < scores[0] < scores[2] < 1
    assert scores[3:] == [0, 0, 1, 1]
