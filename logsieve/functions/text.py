"""The detector's tokeniser as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of two or more word characters: letters and digits
# of any script, and underscore (Java regex, Unicode classes).
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Array of terms of a text, left to right, after full Unicode lower-casing.

    A null text gives an empty array, so callers never need to special-case it.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0),
        F.array().cast("array<string>"),
    )
