"""Strict parsing and type conversion of CSV records stored in a string column.

``from_csv`` and casts accept malformed quotes, padded numbers and 'NaN'. Loads must reject these,
so fields are validated against a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekbeat.functions.dates import parse_iso_date

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields; return null for a null line or malformed quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional minus as a bigint; return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column, exponent: bool = True) -> Column:
    """Parse a finite double, or return null. ``exponent`` allows scientific notation."""
    value = text.try_cast("double")
    is_valid_format = text.rlike(_SCIENTIFIC_PATTERN if exponent else _DECIMAL_PATTERN)
    return F.when(is_valid_format & (F.abs(value) < math.inf), value)


def parse_string(text: Column) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.when(text != "", text)


# Ordered from the narrowest type to the widest.
PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "date": parse_iso_date,
    "string": parse_string,
}


def infer_field_type(text: Column) -> Column:
    """Return the name of the narrowest type the field parses as, or null for an empty field."""
    return F.coalesce(
        *(F.when(parse(text).isNotNull(), dtype) for dtype, parse in PARSERS.items())
    )
