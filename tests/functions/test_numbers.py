import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from weekbeat.functions.numbers import array_median, relative_change, round_hundredths


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_relative_change_uses_floating_point_division_semantics(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [
        (9.0, 8.0, 0.125),
        (0.0, 25.0, -1.0),
        (1.0, -2.0, -1.5),
        (0.0, 0.0, math.nan),
        (3.0, 0.0, math.inf),
        (3.0, -0.0, math.inf),
        (-3.0, 0.0, -math.inf),
        (None, 0.0, None),
        (1.0, None, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "x double, x_prev double")

    assert_rows(df.withColumn("movt", relative_change("x")), cases)


def test_round_hundredths_matches_numpy_exactly(spark):
    values = np.concatenate(
        [np.arange(-3000, 3000) / 1000, [1e15 + 0.125, math.inf, math.nan]]
    )
    df = spark.createDataFrame([(float(value),) for value in values], "x double")

    rounded = [row[0] for row in df.select(round_hundredths(F.col("x"))).collect()]

    np.testing.assert_array_equal(rounded, np.round(values, 2))
    assert "-0.0" not in map(str, rounded)


def test_array_median_averages_middle_values_for_even_length(spark):
    df = spark.createDataFrame(
        [([5.0],), ([9.0, 1.0, 2.0],), ([9.0, 1.0, 4.0, 2.0],)], ["x"]
    )

    assert_rows(df.select(array_median(F.col("x"))), [(5,), (2,), (3,)])
