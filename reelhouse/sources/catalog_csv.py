"""Catalog hand-off as headed CSV text with pipe-joined lists.

Writing keeps leading and trailing blanks, doubles embedded quotes and
quotes fields that need it, so titles that open with a quote, hold commas
or read ``NA`` or ``null`` survive; a null field is written empty and an
empty string as ``""``, so the two stay apart on reading.  Reading selects
columns by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import join_pipe_list, parse_year, split_pipe_list

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

CATALOG_CSV_COLUMNS = ("tconst", "primaryTitle", "startYear", "genres", "directors", "actors")

# Read-side marker for a quoted empty field, so "" reads back as an empty
# string while an unquoted empty field reads back as null.
EMPTY_MARK = "\u0000empty\u0000"


def _raw(spark: SparkSession, path: str) -> DataFrame:
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
           .option("emptyValue", EMPTY_MARK).csv(path))
    return raw.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])


def catalog_text_rows(catalog: DataFrame, title: str = "primaryTitle",
                      year: str = "startYear") -> DataFrame:
    """Catalog rows with lists joined by pipes, nulls and ``nan`` elements dropped."""
    return catalog.select(
        "tconst", F.col(title).alias("primaryTitle"), F.col(year).cast("bigint").alias("startYear"),
        join_pipe_list(F.col("genres")).alias("genres"),
        join_pipe_list(F.col("directors")).alias("directors"),
        join_pipe_list(F.col("actors")).alias("actors"))


def write_catalog_csv(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """The CSV as written: six text columns picked by header name, year as bigint."""
    raw = _raw(spark, path)
    return raw.select(
        "tconst", "primaryTitle", F.col("startYear").cast("bigint").alias("startYear"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("genres", "directors", "actors")])


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV restored to typed catalog rows: list columns and an integer year (0 if unreadable)."""
    raw = _raw(spark, path)
    return raw.select(
        "tconst", "primaryTitle", parse_year(F.col("startYear")).alias("startYear"),
        *[split_pipe_list(F.col(c)).alias(c) for c in ("genres", "directors", "actors")])
