"""Test toxicity scoring on held-out labels. The insults and group names are made-up words."""

import random
import tracemalloc
import zlib
from collections.abc import Callable
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpora import generate_text, read_texts, write_corpus
from tests.support.compare import assert_rows
from weekbeat.llm.arrays import lengths_to_offsets
from weekbeat.llm.corpus import read_documents, read_labels
from weekbeat.llm.factorization import FactorizationMachine, SparseRows
from weekbeat.llm.queries import toxicity_scores
from weekbeat.llm.toxicity import fit_toxicity_model, score_toxicity


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def taught(spark, tmp_path_factory):
    """Return a function that fits a toxicity model on (text, label) pairs."""

    def fit(examples: list[tuple[str, bool]], **options):
        rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        labels = [
            (doc_id, None, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)
        ]
        folder = write_corpus(tmp_path_factory.mktemp("taught"), rows, labels)
        return fit_toxicity_model(
            read_documents(spark, folder), read_labels(spark, folder), **options
        )

    return fit


def test_every_row_gets_a_probability(spark, corpus_dir):
    scores = toxicity_scores(spark, corpus_dir)

    is_valid = "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
    expected = [
        (doc_id, is_held_out(doc_id), True) for doc_id, _ in read_texts(corpus_dir)
    ]
    assert_rows(scores.selectExpr("doc_id", "held_out", is_valid), expected)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_labels(spark, sample_dir).select("doc_id", "toxic").collect())

    scores = toxicity_scores(spark, sample_dir).collect()

    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95
    flipped = [
        (doc_id, None, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    flipped_dir = write_corpus(tmp_path, read_texts(sample_dir)[::-1], flipped)
    assert_rows(toxicity_scores(spark, flipped_dir), scores)


@pytest.mark.parametrize(
    "share", [0.6, 1.0], ids=["each term tells", "no term tells alone"]
)
def test_learns_interactions_that_a_linear_model_cannot(taught, documents_of, share):
    rng = random.Random(0)
    insults = ("zorg", "blix")
    groups = ("quuds", "wemps")

    def make_example(seed: int) -> tuple[str, bool]:
        insult = rng.randrange(2)
        group = rng.randrange(2)
        has_phrase = rng.random() < share
        phrase = f"{insults[insult]} {groups[group]}" if has_phrase else ""
        return f"{generate_text(seed, 30)} {phrase}", has_phrase and insult == group

    examples = [make_example(seed) for seed in range(1000)]
    test_docs = documents_of(enumerate(text for text, _ in examples[800:]))

    def accuracy(factors: int) -> float:
        scores = score_toxicity(
            test_docs, taught(examples[:800], factors=factors)
        ).collect()
        return np.mean(
            [row.predicted == examples[800 + row.doc_id][1] for row in scores]
        )

    assert accuracy(factors=0) < 0.8 and accuracy(factors=8) > 0.99


def test_learns_insults_from_two_examples_in_low_resource_language(
    taught, documents_of
):
    insults = ("quog", "wurx", "jyff")
    rare_lang = "ké lu mo ni"
    examples = [(generate_text(seed, 20), False) for seed in range(260)]
    examples += [(f"{generate_text(seed, 20)} zorg", True) for seed in range(260, 300)]
    examples += [(generate_text(seed, 20, rare_lang), False) for seed in range(30)]
    examples += [
        (generate_text(n, 20, rare_lang) + f" {insults[n % 3]}" * 2, True)
        for n in range(30, 36)
    ]
    texts = [
        generate_text("new", 20, rare_lang) + f" {word}" * 2 for word in (*insults, "")
    ]

    scores = score_toxicity(documents_of(enumerate(texts)), taught(examples))

    assert_rows(scores.select("doc_id", "predicted"), [(0, 1), (1, 1), (2, 1), (3, 0)])


def test_learns_interaction_despite_hundreds_of_more_frequent_terms(
    taught, documents_of
):
    filler = " ".join(map("".join, product("cfghjxyäö", repeat=3)))
    pairs = [
        ("zorg quud", True),
        ("blix wemp", True),
        ("zorg wemp", False),
        ("blix quud", False),
    ]
    model = taught(pairs * 100 + [(filler, False), (f"{filler} vrak", True)] * 150)

    scores = score_toxicity(documents_of(enumerate(text for text, _ in pairs)), model)

    assert_rows(scores.select("doc_id", "predicted"), [(0, 1), (1, 1), (2, 0), (3, 0)])


def test_downsampling_preserves_base_rate_and_long_text_is_not_truncated(
    taught, documents_of
):
    examples = [(f"{generate_text(seed, 80)} zorg", True) for seed in range(100)]
    examples += [("plain", seed % 10 == 0) for seed in range(2000)]
    model = taught(examples, examples_per_label=200)
    texts = ["plain", generate_text("long", 20_000) + " “ZORG”!" * 200]

    scores = dict(
        score_toxicity(documents_of(enumerate(texts)), model)
        .drop("predicted")
        .collect()
    )

    assert scores[0] == pytest.approx(0.1, abs=0.03) and scores[1] > 0.5


def test_fit_does_not_load_all_examples_into_memory(taught, documents_of):
    words = list(map("".join, product("cfghjxyäö", repeat=3)))
    texts = ["", " ".join(words), " ".join([*words, "zorg"])]
    examples = [(texts[0], False)] * 100 + [(texts[1], False), (texts[2], True)] * 1500

    model, peak_bytes = measure_peak_memory(lambda: taught(examples))

    # Each term in an example takes 8 bytes.
    assert peak_bytes < 8 * len(words) * 3000
    scores = score_toxicity(documents_of(enumerate(texts)), model)
    assert_rows(scores.select("doc_id", "predicted"), [(0, 0), (1, 0), (2, 1)])


def test_fit_does_not_copy_model_parameters():
    n_features, labels = 500_000, np.arange(200) % 2
    rows = SparseRows(np.arange(201), labels * (n_features - 1), np.ones(200))

    model, peak_bytes = measure_peak_memory(
        lambda: FactorizationMachine.fit(rows, labels, np.ones(200), n_features)
    )

    # Accumulators and penalties take 64 bytes per feature; copying its factor vector would add 32.
    assert peak_bytes < 96 * n_features
    assert np.array_equal(model.predict(rows) >= 0.5, labels)


def test_predicts_non_toxic_without_training_labels(taught, documents_of):
    scores = score_toxicity(documents_of([(1, "zorg"), (2, None)]), taught([]))

    assert_rows(scores.select("doc_id", "predicted"), [(1, 0), (2, 0)])


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    values = rng.random(6)
    model = FactorizationMachine(np.array([0.3]), weights, factors)
    vectors = (factors * values).T

    probs = model.predict(SparseRows(np.array([0, 0, 6]), np.arange(6), values))

    pairwise_sum = sum(left @ right for left, right in combinations(vectors, 2))
    assert np.log(probs / (1 - probs)) == pytest.approx(
        [0.3, 0.3 + weights @ values + pairwise_sum]
    )


def test_learns_only_interactions_unexplained_by_linear_weights():
    rng = np.random.default_rng(0)
    # Every feature is more likely in longer texts, so all feature pairs are correlated.
    present = rng.random((10_000, 50)) < rng.uniform(0.2, 0.8, (10_000, 1))
    linear_term = 2.0 * present[:, :3].sum(axis=1) - 3
    interaction_term = np.where(present[:, 7] ^ present[:, 49], 1, -1)
    offsets = lengths_to_offsets(present.sum(axis=1))
    features = np.nonzero(present)[1]
    rows = SparseRows(offsets, features, np.ones(len(features)))

    def find_interactions(log_odds: np.ndarray) -> list[list[int]]:
        labels = rng.random(len(rows)) < 1 / (1 + np.exp(-log_odds))
        factors = FactorizationMachine.fit(rows, labels, np.ones(len(rows)), 50).factors
        return np.argwhere(abs(np.triu(factors.T @ factors, 1)) > 0.25).tolist()

    assert find_interactions(linear_term + interaction_term) == [[7, 49]]
    assert find_interactions(linear_term) == []
