"""Catalog build: raw title, crew, principal and name dumps to one row per credited movie.

Plan shape: titles and crew are de-duplicated by tconst; acting credits are
capped to the first five per title with a ranked window (Spark applies the
limit per map task before the shuffle, so a title with a huge credit list
is cut early); credits are semi-joined to kept movies before names are
resolved, so the join on person id only sees credits that can survive;
adaptive execution splits the partition of a heavily credited person;
per-title lists are rebuilt in credit order and left-joined onto titles,
all co-partitioned on tconst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import (
    is_missing, null_if_missing, parse_year, split_ids, split_labels,
)

ACTING = ("actor", "actress")


def distinct_titles(title_basics: DataFrame) -> DataFrame:
    """One row per tconst (rows sharing a tconst are copies)."""
    return title_basics.dropDuplicates(["tconst"])


def movie_titles(title_basics: DataFrame) -> DataFrame:
    """Titles of type exactly ``movie`` with genres present: tconst, primaryTitle, startYear, genres."""
    kept = title_basics.where((F.col("titleType") == "movie") & ~is_missing(F.col("genres")))
    return (kept.select("tconst", "primaryTitle", "startYear", "genres")
            .dropDuplicates(["tconst"])
            .select("tconst",
                    null_if_missing(F.col("primaryTitle")).alias("primaryTitle"),
                    parse_year(F.col("startYear")).alias("startYear"),
                    split_labels(F.col("genres")).alias("genres")))


def known_names(name_basics: DataFrame) -> DataFrame:
    """Person ids with a usable name: nconst, primaryName as stored."""
    return (name_basics.where(~is_missing(F.col("primaryName")))
            .select("nconst", "primaryName").dropDuplicates(["nconst"]))


def director_credits(title_crew: DataFrame) -> DataFrame:
    """(tconst, pos, nconst) for each director id of each title, in field order."""
    crew = title_crew.select("tconst", "directors").dropDuplicates(["tconst"])
    return (crew.where(~is_missing(F.col("directors")))
            .select("tconst", F.posexplode(split_ids(F.col("directors"))).alias("pos", "nconst")))


def first_n_cast(title_principals: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` acting credits per title by (ordering, nconst): tconst, position, nconst.

    Exact copies share a dense rank, so ranking and de-duplication happen in
    one shuffle on tconst; the rank limit is applied before the shuffle too.
    """
    acting = title_principals.where(F.col("category").isin(*ACTING)).select(
        "tconst", "ordering", "nconst")
    w = Window.partitionBy("tconst").orderBy("ordering", "nconst")
    ranked = acting.withColumn("position", F.dense_rank().over(w)).where(F.col("position") <= n)
    return (ranked.dropDuplicates(["tconst", "ordering", "nconst"])
            .select("tconst", F.col("position").cast("int"), "nconst"))


def resolve_names(credits: DataFrame, names: DataFrame, pos: str, out: str) -> DataFrame:
    """Per tconst, the list of resolved names in ``pos`` order; unknown ids are dropped."""
    resolved = credits.join(names, "nconst")
    ordered = F.sort_array(F.collect_list(F.struct(F.col(pos), F.col("primaryName"))))
    return resolved.groupBy("tconst").agg(ordered.alias("_l")).select(
        "tconst", F.col("_l.primaryName").alias(out))


def catalog_with_lists(title_basics: DataFrame, title_crew: DataFrame,
                       title_principals: DataFrame, name_basics: DataFrame,
                       cast_cap: int = 5) -> DataFrame:
    """Kept movies with their genre, director and actor lists, before the credited filter."""
    movies = movie_titles(title_basics)
    names = known_names(name_basics)
    keys = movies.select("tconst")
    directors = resolve_names(director_credits(title_crew).join(keys, "tconst", "left_semi"),
                              names, "pos", "directors")
    actors = resolve_names(first_n_cast(title_principals, cast_cap).join(keys, "tconst", "left_semi"),
                           names, "position", "actors")
    empty = F.array().cast("array<string>")
    return (movies.join(directors, "tconst", "left").join(actors, "tconst", "left")
            .select("tconst", "primaryTitle", "startYear", "genres",
                    F.coalesce("directors", empty).alias("directors"),
                    F.coalesce("actors", empty).alias("actors")))


def build_catalog(title_basics: DataFrame, title_crew: DataFrame, title_principals: DataFrame,
                  name_basics: DataFrame, cast_cap: int = 5) -> DataFrame:
    """One row per credited movie: tconst, primaryTitle, startYear, genres, directors, actors."""
    lists = catalog_with_lists(title_basics, title_crew, title_principals, name_basics, cast_cap)
    return lists.where((F.size("directors") > 0) | (F.size("actors") > 0))
