"""Tests for language identification, using reference Kneser-Ney smoothing and held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text, read_texts, write_corpus
from tests.support.compare import assert_rows, executed_plan
from weekbeat.llm.corpus import read_documents
from weekbeat.llm.kneser_ney import (
    ALPHABET_SIZE,
    cross_entropies,
    fit_character_models,
    ngram_probabilities,
)
from weekbeat.llm.language_id import (
    EntropyThreshold,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from weekbeat.llm.queries import language_predictions
from weekbeat.workspace import materialize

# Syllables for two synthetic languages.
SYLLABLES = {"north": "ka lo mi ne su ta ri", "south": "ké lu mo ni sa to re"}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def trigrams(text: str) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded = "  " + "".join(f"{word} " for word in words)
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_cross_entropies_match_interpolated_kneser_ney_reference(documents_of):
    train_texts = [generate_text(seed, 40) for seed in range(5)]
    train_df = documents_of((0, text, "north") for text in train_texts).select(
        "lang", "text"
    )
    texts = [generate_text("new", 10), "", "Żółw, 12 kalo!", "k"]

    models = fit_character_models(train_df, order=3, most_grams=10_000)
    entropies, lengths = cross_entropies([models["north"]], 3, pa.array(texts))

    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    expected = [
        [-math.log2(reference_kneser_ney_probability(counts, g)) for g in trigrams(t)]
        for t in texts
    ]
    assert lengths.tolist() == list(map(len, expected))
    assert entropies[:, 0] * lengths == pytest.approx(list(map(sum, expected)))


def test_pruned_model_probabilities_sum_to_one(documents_of):
    train_df = documents_of([(0, generate_text(0, 500), "north")]).select(
        "lang", "text"
    )

    (model,) = fit_character_models(train_df, order=3, most_grams=60).values()

    assert np.count_nonzero(model.own) == 60
    for context in ("ka", " k", "zz"):
        windows = np.array(
            [(*map(ord, context), cp) for cp in range(ALPHABET_SIZE)], np.uint32
        )
        assert next(ngram_probabilities([model], windows)).sum() == pytest.approx(1)


def test_model_retains_millions_of_ngrams_without_pruning(documents_of):
    # Use random CJK ideographs so that nearly every n-gram is unique.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9F00, 700_000)))

    model = fit_language_model(documents_of([(1, text, "wide")])).models["wide"]

    padded = f"   {text} "
    ngrams = {
        padded[end - n : end] for end in range(4, len(padded) + 1) for n in range(1, 5)
    }
    assert np.count_nonzero(model.own) == len(ngrams) > 2_000_000


def test_every_row_is_scored_and_only_texts_without_letters_are_undetermined(
    spark, corpus_dir
):
    predictions = language_predictions(spark, corpus_dir)

    assert_rows(
        predictions.selectExpr(
            "doc_id", "held_out", "lang_pred != 'und'", "score BETWEEN 0 AND 1"
        ),
        [
            (doc_id, is_held_out(doc_id), any(map(str.isalpha, text)), True)
            for doc_id, text in read_texts(corpus_dir)
        ],
    )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_documents(spark, sample_dir).select("doc_id", "text", "lang").collect()
    masked_rows = [
        (*row[:2], "hidden" if is_held_out(row.doc_id) else row.lang) for row in rows
    ]
    input_dir = write_corpus(tmp_path, masked_rows)

    predictions = language_predictions(spark, input_dir).filter("held_out").collect()

    true_labels = {row.doc_id: row.lang for row in rows}
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.99
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_rejects_unknown_languages_and_keeps_unseen_texts_in_known_languages(
    documents_of,
):
    def generate_rows(seeds: range) -> list[tuple]:
        return [
            (n, generate_text(n, 40, SYLLABLES[lang]), lang)
            for n in seeds
            for lang in SYLLABLES
        ]

    model = fit_language_model(documents_of(generate_rows(range(200))))
    unknown_texts = [
        generate_text(0, 40, "ak ol im en us at ir"),
        generate_text(0, 40, "да нет при вет"),
        "123",
        None,
    ]
    documents = documents_of(
        [*generate_rows(range(200, 300)), *((-1, text) for text in unknown_texts)]
    )

    assert_rows(
        drop_unidentified(documents, model).drop("source"),
        generate_rows(range(200, 300)),
    )


def test_rejects_similar_unknown_language_and_keeps_short_texts_in_known_languages(
    documents_of,
):
    known_langs = SYLLABLES | {"east": "bi do fu ga he ji", "west": "pa qo ve wu xi ya"}
    unknown_syllables = "ka lo mi ne su ta ro"
    train_rows = [
        (n, generate_text(n, 80, known_langs[lang]), lang)
        for n in range(200)
        for lang in known_langs
    ]
    valid_texts = [
        generate_text(-n, n % 80 + 1, syllables)
        for n in range(1, 81)
        for syllables in known_langs.values()
    ]
    test_rows = [
        *enumerate(valid_texts),
        *((-1, generate_text(n, 80, unknown_syllables)) for n in range(100)),
    ]

    filtered_df = drop_unidentified(
        documents_of(test_rows), fit_language_model(documents_of(train_rows))
    )

    assert_rows(filtered_df.select("doc_id", "text"), list(enumerate(valid_texts)))


def test_entropy_threshold_decreases_with_sample_size_and_text_length():
    def fit_thresholds(count: int) -> np.ndarray:
        samples = {
            "entropy": [1.9, 2.0, 2.1],
            "characters": [1000] * 3,
            "count": [count] * 3,
        }
        return EntropyThreshold.fit(pa.table(samples), 0.001).at(
            np.array([10, 1000, 100_000])
        )

    assert (fit_thresholds(2) > fit_thresholds(20)).all() and (
        fit_thresholds(20) > fit_thresholds(200)
    ).all()
    short_text_threshold, *long_text_thresholds = fit_thresholds(10**8)
    assert short_text_threshold > 3 and long_text_thresholds == pytest.approx(
        [2.1, 2.1], abs=0.01
    )


@pytest.mark.parametrize("common, rare", [(200, 1), (200, 8), (0, 8)])
def test_rejects_unknown_languages_when_trained_with_rare_label(
    documents_of, common, rare
):
    train_rows = [
        (n, generate_text(n, 40, SYLLABLES["north"]), "north") for n in range(common)
    ]
    train_rows += [
        (-n, generate_text(n, 40, SYLLABLES["south"]), "south") for n in range(rare)
    ]
    # Syllables for synthetic words in Cyrillic, Han and Latin scripts.
    unknown_langs = ("да нет при вет", "日 本 語 文", "ék ul om in as ot er")
    test_rows = [(-1, generate_text(0, 40, syllables)) for syllables in unknown_langs]
    test_rows += [
        (n, generate_text(f"new {n}", 40, SYLLABLES["south"])) for n in range(rare - 1)
    ]

    filtered_df = drop_unidentified(
        documents_of(test_rows), fit_language_model(documents_of(train_rows))
    )

    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(rare - 1))


def test_calibration_uses_one_python_worker_per_task(documents_of, monkeypatch):
    python_eval_counts = []

    def materialize_spy(df):
        plan = executed_plan(df)
        # The two branches of a union run in separate tasks.
        python_eval_counts.append(plan.count("ArrowEvalPython") - plan.count("Union"))
        return materialize(df)

    monkeypatch.setattr("weekbeat.llm.language_id.materialize", materialize_spy)

    fit_language_model(
        documents_of((seed, generate_text(seed, 40), "north") for seed in range(10))
    )

    assert max(python_eval_counts) == 1


def test_tie_selects_first_language_alphabetically_and_splits_score(documents_of):
    documents = documents_of([(1, "same text", "b"), (2, "same text", "a")])

    predictions = identify_languages(documents, fit_language_model(documents))

    assert_rows(
        predictions.select("lang_pred", "score", "rejected"), [("a", 0.5, False)] * 2
    )


def test_empty_model_rejects_only_texts_without_letters(documents_of):
    documents = documents_of([(1, "some text"), (2, "42", "numbers")])

    predictions = identify_languages(documents, fit_language_model(documents))

    assert_rows(predictions, [(1, "und", 0, None, False), (2, "und", 0, None, True)])
