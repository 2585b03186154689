"""Text field rules: missing values, year parsing and list splitting or joining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps mark a missing value with this literal.
MISSING_MARK = "\\N"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def is_missing(c: Column) -> Column:
    """True when a dump field is null, empty or the missing mark."""
    return c.isNull() | (c == F.lit("")) | (c == F.lit(MISSING_MARK))


def null_if_missing(c: Column) -> Column:
    return F.when(~is_missing(c), c)


def parse_year(c: Column, default: int | None = 0) -> Column:
    """The trimmed text read as a decimal number, truncated toward zero.

    Unreadable, missing or out-of-range text gives ``default`` (0 for the
    catalog, null for the store upserts).
    """
    trimmed = F.trim(c)
    number = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    year = number.try_cast("bigint")
    return year if default is None else F.coalesce(year, F.lit(default).cast("bigint"))


def split_labels(c: Column) -> Column:
    """Genre text split on commas, untrimmed, order and repeats kept."""
    return F.split(c, ",")


def split_ids(c: Column) -> Column:
    """Person-id text split on commas, each trimmed, blanks and missing marks dropped."""
    parts = F.transform(F.split(c, ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: (x != F.lit("")) & (x != F.lit(MISSING_MARK)))


def split_pipe_list(c: Column) -> Column:
    """Pipe-joined text back to a list; null or empty text gives an empty list."""
    return F.when(c.isNull() | (c == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(c, "[|]"))


def join_pipe_list(c: Column) -> Column:
    """A list joined with pipes, nulls and the literal ``nan`` dropped; null or empty gives ''."""
    kept = F.filter(c, lambda x: x.isNotNull() & (x != F.lit("nan")))
    return F.coalesce(F.array_join(kept, "|"), F.lit(""))


def empty_if_null(c: Column) -> Column:
    """Null lists are returned as empty lists."""
    return F.coalesce(c, F.array().cast("array<string>"))
