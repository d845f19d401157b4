"""Tests for CSV record parsing. The malformed records are synthetic."""

from itertools import product

from tests.support.columns import apply_to_texts
from weekbeat.functions.csv_records import parse_bigint, parse_double, split_record


def reference_split_csv(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_split_record_matches_reference_for_all_short_records(spark):
    lines = (
        "".join(line) for size in range(8) for line in product('a,"\n', repeat=size)
    )
    expected = {line: reference_split_csv(line) for line in lines}

    assert apply_to_texts(spark, split_record, expected) == expected


def test_split_record_handles_very_long_records(spark):
    lines = [
        '"' + 'x""\\' * 100_000 + '",end',
        '"",' * 100_000,
        '"' + "open," * 100_000,
    ]
    expected = {line: reference_split_csv(line) for line in lines}

    assert apply_to_texts(spark, split_record, lines) == expected


def test_parse_bigint_accepts_only_plain_64_bit_integers(spark):
    invalid = [str(2**63), " 7", "7\n", "+7", "7.0", "-", "٧", ""]
    expected = {"007": 7, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}

    assert apply_to_texts(spark, parse_bigint, expected) == expected


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    invalid = ["NaN", "Infinity", "1e999", " 7", "7d", "0x1p3", "1,000", "1e", ""]
    expected = {"7": 7.0, "-0.25": -0.25, "1.5E+2": 150.0, **dict.fromkeys(invalid)}

    assert apply_to_texts(spark, parse_double, expected) == expected
