"""String expressions for email addresses, greetings, names and spreadsheet URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email format: LOCAL@DOMAIN.SUFFIX. Note that the suffix may contain a '|'.
EMAIL_PATTERN = r"\A[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Z|a-z]+[A-Za-z]\z"

# Zero-based index of DOCUMENT when https://host/spreadsheets/d/DOCUMENT/edit is split on '/'.
DOCUMENT_ID_SEGMENT = 5


def is_valid_address(address: Column) -> Column:
    """Check whether the full, untrimmed string is a valid email address; null input gives null."""
    return address.rlike(EMAIL_PATTERN)


def greeting(name: Column) -> Column:
    """Build the report email greeting, falling back to 'there' if the name is null or empty."""
    return F.concat(
        F.lit("Hello "), F.when(name != "", name).otherwise("there"), F.lit(",")
    )


def sheet_document_id(url: Column | str) -> Column:
    """Extract the document ID from a spreadsheet URL; return null if it has too few segments."""
    return F.get(F.split(url, "/"), DOCUMENT_ID_SEGMENT)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert non-ASCII letters and symbols."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def name_key(name: Column | str) -> Column:
    """Normalise a name for matching: lowercase ASCII letters, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(ascii_lower(name), r"[ \t\r\n]+", " "))
