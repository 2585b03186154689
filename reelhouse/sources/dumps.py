"""The raw tab-separated dumps: headed, ``\\N`` for a missing value, quotes taken literally.

Columns are picked by header name, never by position, because the dumps
may carry extra columns or a different column order.  Every field is read
as text; an empty field or the missing mark becomes null.

A line whose number of fields differs from the header's is broken: which of
its fields is which cannot be told.  Such lines never reach a typed table;
``broken_lines`` returns them for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import null_if_missing

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# File name and wanted columns of each dump, with the columns read as integers.
DUMPS = {
    "title_basics": ("title.basics.tsv", ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                                          "startYear", "endYear", "runtimeMinutes", "genres"), ()),
    "title_crew": ("title.crew.tsv", ("tconst", "directors", "writers"), ()),
    "title_principals": ("title.principals.tsv", ("tconst", "ordering", "nconst", "category", "job",
                                                  "characters"), ("ordering",)),
    "name_basics": ("name.basics.tsv", ("nconst", "primaryName", "birthYear", "deathYear",
                                        "primaryProfession", "knownForTitles"), ()),
}


def _lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header's column names, and every other line that is not empty with its fields.

    A line ends at a line feed, a carriage return or both; each file of a
    folder begins with the header.
    """
    header = spark.read.options(**TSV_OPTIONS).csv(path).columns
    lines = spark.read.text(path).select(F.col("value").alias("line")).where(
        (F.col("line") != "") & (F.col("line") != "\t".join(header)))
    return header, lines.withColumn("fields", F.split("line", "\t", -1))


def broken_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct line with too few or too many fields, unchanged, and how often it occurs."""
    header, lines = _lines(spark, path)
    n = F.size("fields")
    return lines.where(n != len(header)).groupBy("line", n.alias("fields")).agg(F.count("*").alias("copies")).select(
        "line", "fields", F.when(F.col("fields") < len(header), "too_few").otherwise("too_many").alias("reason"), "copies")


def read_dump(spark: SparkSession, path: str, columns: tuple[str, ...],
              int_columns: tuple[str, ...] = ()) -> DataFrame:
    """One dump file or folder, the named columns of its good lines only, missing fields as null."""
    header, lines = _lines(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    good = lines.where(F.size("fields") == len(header))
    fields = {c: null_if_missing(F.get("fields", F.lit(header.index(c)))) for c in columns}
    return good.select(*[(f.try_cast("int") if c in int_columns else f).alias(c) for c, f in fields.items()])


def read_dumps(spark: SparkSession, dumps_dir: str) -> dict[str, DataFrame]:
    """The four dumps of a folder, by table name."""
    return {name: read_dump(spark, f"{dumps_dir.rstrip('/')}/{file}", cols, ints)
            for name, (file, cols, ints) in DUMPS.items()}
