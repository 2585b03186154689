"""Operators on the list columns of the stored movie table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_COLUMNS = (("director", "directors"), ("actor", "actors"))


def distinct_elements(c: Column) -> Column:
    """The distinct non-null elements of a list (null list gives an empty list)."""
    return F.array_distinct(F.filter(F.coalesce(c, F.array().cast("array<string>")),
                                     lambda x: x.isNotNull()))


def unordered_pairs(c: Column) -> Column:
    """All (a, b) with a < b by code point among the distinct non-null elements of one row's list.

    Lists are per-row and short (a genre set, a capped cast), so the pairs are
    built inside the row rather than by joining rows with each other.
    """
    items = distinct_elements(c)
    pairs = F.flatten(F.transform(items, lambda x: F.transform(
        items, lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return F.filter(pairs, lambda p: p["a"] < p["b"])


def pair_counts(store: DataFrame, column: str, a: str, b: str) -> DataFrame:
    """Rows listing both elements of each unordered pair, aggregated map-side first."""
    pairs = store.select(F.explode(unordered_pairs(F.col(column))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias(a), F.col("p.b").alias(b)).agg(
        F.count(F.lit(1)).alias("movies"))


def people(store: DataFrame) -> DataFrame:
    """(role, person_name, id) once per row and name, from the director and actor lists."""
    parts = [store.select(F.lit(role).alias("role"),
                          F.explode(distinct_elements(F.col(col))).alias("person_name"), "id")
             for role, col in ROLE_COLUMNS]
    return parts[0].unionByName(parts[1])


def ranked_top(df: DataFrame, k: int, order: list[Column], partition: list[str] | None = None,
               rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows (per partition) by ``order``, ranked from 1.

    Without a partition this is a top-k that never sorts the whole input;
    with one, Spark cuts each group to ``k`` rows before the shuffle.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
