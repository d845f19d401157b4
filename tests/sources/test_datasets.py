import csv
import math
from itertools import product
from pathlib import Path

import pytest

from tests.support.awkward import NAMES
from tests.support.compare import assert_rows
from weekbeat.sources.datasets import read_csv, read_dataset, write_csv, write_dataset

SCHEMA = "name string, value double"


def test_csv_round_trip_preserves_values(spark, output_dir):
    special_strings = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('",\\\r\n #', repeat=size)
    ]
    names = [*NAMES, *special_strings, "null", "NaN", "\\N", "\t", None]
    values = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e300]
    rows = list(product(names, values))

    assert_rows(
        write_csv(spark.createDataFrame(rows, SCHEMA), output_dir, "export"), rows
    )


def test_csv_export_is_compatible_with_stdlib_reader(spark, output_dir):
    df = spark.createDataFrame([(name, 1.0) for name in NAMES], SCHEMA).coalesce(1)

    write_csv(df, output_dir, "export")

    (csv_path,) = Path(output_dir, "export").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record["name"] for record in csv.DictReader(csv_file)] == NAMES


@pytest.mark.parametrize(
    "text", ["name,value\na,many\n", "name,value\na,1,extra\n", "value,name\n1,2\n"]
)
def test_read_fails_on_malformed_csv(spark, tmp_path, text):
    """The malformed inputs are synthetic."""
    (tmp_path / "export.csv").write_text(text)

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_write_overwrites_only_target_dataset(spark, output_dir):
    assert read_dataset(spark, output_dir, "numbers", "id long").isEmpty()
    write_dataset(spark.range(3), output_dir, "neighbour")
    write_dataset(spark.range(5), output_dir, "numbers")

    assert_rows(write_dataset(spark.range(1), output_dir, "numbers"), [(0,)])
    assert read_dataset(spark, output_dir, "neighbour", "id long").count() == 3
