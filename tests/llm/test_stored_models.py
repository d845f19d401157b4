"""Test that reloaded models make the same predictions as fitted ones. All words are made up."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from weekbeat.llm.factorization import FactorizationMachine
from weekbeat.llm.language_id import (
    ORDER,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from weekbeat.llm.toxicity import ToxicityModel


@pytest.mark.parametrize("terms, factors", [(40, 8), (40, 0), (0, 8)])
def test_toxicity_model_round_trips_exactly(spark, output_dir, terms, factors):
    rng = np.random.default_rng(0)
    params = [rng.normal(size=shape) for shape in (1, terms, (factors, terms))]
    model = ToxicityModel(
        rng.integers(0, 2**64, terms, np.uint64), FactorizationMachine(*params)
    )

    model.save(spark, output_dir)
    loaded = ToxicityModel.load(spark, output_dir)

    for actual, expected in zip(
        [loaded.terms, *vars(loaded.machine).values()], [model.terms, *params]
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_language_model_round_trip_preserves_predictions_and_thresholds(
    spark, documents_of, output_dir
):
    train_rows = [(seed, generate_text(seed, 40), "north") for seed in range(100)]
    train_rows += [
        (-seed, generate_text(seed, 40, "ké lu mo ni"), "rare") for seed in range(1, 4)
    ]
    test_docs = documents_of(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("new", 9),
                generate_text("new", 9, "ké lu mo ni"),
            ]
        )
    )
    model = fit_language_model(documents_of(train_rows), order=3)

    model.save(spark, output_dir)
    predictions = identify_languages(
        test_docs, LanguageModel.load(spark, output_dir)
    ).collect()

    assert predictions == identify_languages(test_docs, model).collect()
    outcomes = {(row.lang_pred, row.rejected) for row in predictions}
    assert outcomes >= {
        ("north", False),
        ("north", True),
        ("rare", False),
        ("und", True),
    }


def test_empty_language_model_round_trips(spark, output_dir):
    LanguageModel(ORDER, {}).save(spark, output_dir)

    assert LanguageModel.load(spark, output_dir) == LanguageModel(ORDER, {})


@pytest.mark.parametrize("kind", [ToxicityModel, LanguageModel])
def test_loading_missing_model_raises_instead_of_failing_open(spark, output_dir, kind):
    with pytest.raises(AnalysisException):
        kind.load(spark, output_dir)
