"""Project tables stored as Parquet, one file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, by name.
TABLE_NAMES = (
    "title_basics",
    "title_crew",
    "title_principals",
    "name_basics",
    "catalog_feed",
    "movie_store",
    "person_vectors",
    "vector_dump",
    "feature_spec",
    "text_encoder",
    "rec_requests",
    "credit_links",
    "people_store",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    The folder may hold other tables, so only files named like the table are
    picked up; the schema is taken from the existing files because a file
    stream needs it up front.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: stream its folder, picking up only files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
