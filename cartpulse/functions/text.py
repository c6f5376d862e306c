"""Tokenizers and number checks for the feeds' text records.

The log jobs select fields by token position and accept a line by its exact
token count, so empty tokens matter.  ``java_split`` reproduces the splitting
rule the jobs rely on: trailing empty pieces are dropped, an empty string
yields one empty piece, and inner empty pieces stay.  Spark's own ``split``
keeps trailing empties, hence the strip before it.  Anchors use ``\\z``: a
plain ``$`` would also match before a final line break of a stack trace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point,
# optional exponent.  'nan', 'inf' and '12,50' are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def java_split(col: Column | str, delim: str) -> Column:
    """Split at a single character, dropping trailing empty pieces."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, f"[{delim}]+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, f"[{delim}]", -1)))


def log_tokens(col: Column | str) -> Column:
    """Application log tokens: split at ',', each piece at ' ', each of those
    at ':', concatenated in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.flatten(F.transform(
        java_split(c, ","),
        lambda piece: F.flatten(F.transform(
            java_split(piece, " "),
            lambda word: java_split(word, ":")))))


def comma_fields(col: Column | str) -> Column:
    """Order feed fields: split at ',', trailing empty fields dropped."""
    return java_split(col, ",")


def blank_tokens(col: Column | str) -> Column:
    """Host metric tokens: split at ' ' only (not tabs), empty tokens dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(c, " ", -1), "")


def finite_number(col: Column) -> Column:
    """The token as a double when it is a finite decimal number, else NULL."""
    value = F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def token(tokens: Column, index: int) -> Column:
    """Token at a 0-based position, NULL when the array is shorter."""
    return F.get(tokens, index)
