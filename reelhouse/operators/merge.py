"""Keyed upserts of the stored movie table, with fresh surrogate ids for new keys.

Parquet tables are immutable, so an upsert returns the merged table and the
caller writes it to a new location; the table being read is never
overwritten.  Incoming rows are first reduced to one per key (partial
aggregation, so a hot key never lands whole in one task), then merged with
one full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_COLUMNS = ("id", "tconst", "primary_title", "start_year", "genres", "directors", "actors",
                 "embedding")


def _number_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = 0
    for batch in batches:
        batch = batch.copy()
        batch["_local"] = range(seen, seen + len(batch))
        seen += len(batch)
        yield batch


def dense_index(df: DataFrame, order: str, partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 by a unique ``order`` column without funnelling them into one task.

    Rows are range-partitioned and sorted by ``order``, numbered within each
    partition, and shifted by the sizes of the partitions before them (one
    small row per partition).  The numbering depends only on the values, not
    on how partitions fall, so reruns give the same numbers.
    """
    from reelhouse.sources.workspace import materialize, ship_library
    spark = df.sparkSession
    ship_library(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before the numbering pass reads
    # it; the input is written once so both see the same rows cheaply.
    df = materialize(df, "dense_index_input")
    ranged = (df.repartitionByRange(parts, order).sortWithinPartitions(order)
              .withColumn("_part", F.spark_partition_id()))
    schema = T.StructType([*ranged.schema.fields, T.StructField("_local", T.LongType(), False)])
    numbered = materialize(ranged.mapInPandas(_number_rows, schema), "dense_index")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_local")).alias("_index"))


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def merge_into_store(store: DataFrame, incoming: DataFrame, updates: Sequence[str],
                     new_row_defaults: dict[str, Column] | None = None,
                     vector: str | None = None, first_only: bool = False) -> DataFrame:
    """Upsert one incoming row per tconst into the store.

    ``incoming`` has tconst, the ``updates`` columns and optionally
    ``vector`` (an incoming embedding; null keeps the stored one).  Every
    stored row of an incoming tconst takes the updated values and keeps its
    id; other stored rows are unchanged; a new tconst becomes one row with a
    fresh id above every stored id, assigned in tconst order, and defaults for
    the columns not updated.  Nothing is deleted.  With ``first_only``, only the
    stored row with the smallest id of a tconst is updated.

    Stored rows go through one left join with the incoming rows; new rows
    are found with an anti join against the stored keys alone, so the store
    is read once in full and written once.
    """
    from reelhouse.sources.workspace import materialize
    new_row_defaults = new_row_defaults or {}
    # The incoming rows (one per title, update-sized) feed two joins: written once.
    inc = materialize(incoming.select("tconst", *[F.col(c).alias(f"_in_{c}") for c in updates],
                                      *([F.col(vector).alias("_in_vec")] if vector else []),
                                      F.lit(True).alias("_incoming")), "incoming_rows")
    hit = F.coalesce(F.col("_incoming"), F.lit(False))
    target = inc
    if first_only:
        target = inc.join(store.groupBy("tconst").agg(F.min("id").alias("_first")), "tconst")
        hit = hit & (F.col("id") == F.col("_first"))

    def kept_value(c: str) -> Column:
        if c in updates:
            return F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c))
        if c == "embedding" and vector:
            return F.when(hit, F.coalesce(F.col("_in_vec"), F.col(c))).otherwise(F.col(c))
        return F.col(c)

    kept = store.join(target, "tconst", "left").select(*[kept_value(c).alias(c) for c in STORE_COLUMNS])
    types = dict(store.dtypes)

    def new_value(c: str) -> Column:
        if c == "tconst":
            return F.col(c)
        if c in updates:
            return F.col(f"_in_{c}")
        if c == "embedding" and vector:
            return F.col("_in_vec")
        return new_row_defaults.get(c, F.lit(None)).cast(types[c])

    fresh = inc.join(store.select("tconst"), "tconst", "left_anti").select(
        *[new_value(c).alias(c) for c in STORE_COLUMNS if c != "id"])
    return kept.unionByName(number_new_rows(fresh, store))


def number_new_rows(fresh: DataFrame, store: DataFrame) -> DataFrame:
    """New rows with fresh ids above every stored id, in tconst order."""
    max_id = store.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = dense_index(fresh, "tconst")
    return numbered.select((max_id + 1 + F.col("_index")).alias("id"), *fresh.columns)
