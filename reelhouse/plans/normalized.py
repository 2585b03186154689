"""Normalized form of the dumps: people dimensions, movie-person links and lists rebuilt from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing, null_if_missing, parse_year, split_ids, split_labels
from reelhouse.operators import catalog as cat
from reelhouse.operators.merge import merge_into_store
from reelhouse.sources import workspace
from reelhouse.sources.tables import read_table



def _empty():
    return F.array().cast("array<string>")


def credited_people(crew: DataFrame, principals: DataFrame) -> DataFrame:
    """(role, nconst) for every id credited as director (crew) or actor (acting principals), any title."""
    directors = crew.select(F.lit("director").alias("role"),
                            F.explode(split_ids(F.col("directors"))).alias("nconst"))
    actors = principals.where(F.col("category").isin(*cat.ACTING)).select(
        F.lit("actor").alias("role"), "nconst")
    return directors.unionByName(actors).distinct()


def people_dimensions(crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Director and actor dimension rows: role, nconst, primary_name for credited, named people."""
    known = cat.known_names(names).select("nconst", F.col("primaryName").alias("primary_name"))
    return credited_people(crew, principals).join(known, "nconst", "inner").select(
        "role", "nconst", "primary_name")


def upsert_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key; other stored rows stay."""
    return stored.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)


def upsert_people_dimensions(spark: SparkSession, tables_dir: str,
                             stored_dimensions: str | None = None) -> DataFrame:
    """Director and actor dimensions keyed by person id, upserted over any stored ones and written."""
    dims = people_dimensions(read_table(spark, tables_dir, "title_crew"),
                             read_table(spark, tables_dir, "title_principals"),
                             read_table(spark, tables_dir, "name_basics"))
    if stored_dimensions:
        dims = upsert_by_key(spark.read.parquet(stored_dimensions), dims, ["role", "nconst"])
    out = workspace.run_dir(spark, "upsert_people_dimensions")
    return workspace.write_and_reload(dims, out, partition_by=["role"]).select(
        "role", "nconst", "primary_name")


_NAMES_CTE = r"""
names AS (SELECT DISTINCT ON (nconst) nconst, primaryName FROM name_basics
          WHERE primaryName IS NOT NULL AND primaryName NOT IN ('', '\N'))
"""

# Reference SQL for the people dimensions.
UPSERT_PEOPLE_DIMENSIONS_SQL = "WITH " + _NAMES_CTE + r""",
d AS (SELECT DISTINCT trim(x) AS nconst FROM (SELECT unnest(string_split(directors, ',')) AS x FROM title_crew
      WHERE directors IS NOT NULL) WHERE trim(x) NOT IN ('', '\N')),
a AS (SELECT DISTINCT nconst FROM title_principals WHERE category IN ('actor', 'actress'))
SELECT 'director' AS role, d.nconst, n.primaryName AS primary_name FROM d JOIN names n USING (nconst)
UNION ALL SELECT 'actor', a.nconst, n.primaryName FROM a JOIN names n USING (nconst)
"""


def movie_links(basics: DataFrame, crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst, role) links of kept movies to known people; cast capped at five."""
    movies = cat.movie_titles(basics).select("tconst")
    known = cat.known_names(names).select("nconst")
    directors = cat.director_credits(crew).select("tconst", "nconst", F.lit("director").alias("role"))
    actors = cat.first_n_cast(principals, 5).select("tconst", "nconst", F.lit("actor").alias("role"))
    links = directors.unionByName(actors).join(movies, "tconst", "left_semi").join(
        known, "nconst", "left_semi")
    return links.select("tconst", "nconst", "role").distinct()


_LINKS_CTE = _NAMES_CTE + r""",
movies AS (SELECT DISTINCT tconst FROM title_basics
           WHERE titleType = 'movie' AND genres IS NOT NULL AND genres NOT IN ('', '\N')),
dl AS (SELECT tconst, trim(x) AS nconst FROM (
         SELECT tconst, unnest(string_split(directors, ',')) AS x FROM (SELECT DISTINCT ON (tconst) * FROM title_crew)
         WHERE directors IS NOT NULL AND directors NOT IN ('', '\N'))),
al AS (SELECT tconst, nconst FROM (
         SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst) AS position
         FROM (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE category IN ('actor', 'actress')))
       WHERE position <= 5),
links AS (
  SELECT DISTINCT tconst, nconst, 'director' AS role FROM dl
  WHERE tconst IN (SELECT tconst FROM movies) AND nconst IN (SELECT nconst FROM names)
  UNION ALL
  SELECT DISTINCT tconst, nconst, 'actor' AS role FROM al
  WHERE tconst IN (SELECT tconst FROM movies) AND nconst IN (SELECT nconst FROM names))
"""

# Reference SQL for the normalized links.
NORMALIZED_LOAD_SQL = "WITH " + _LINKS_CTE + "SELECT tconst, nconst, role FROM links"


def title_rows(basics: DataFrame) -> DataFrame:
    """Kept movies as store attributes: title (null if missing), year (null if unreadable), genres."""
    kept = basics.where((F.col("titleType") == "movie") & ~is_missing(F.col("genres")))
    return kept.dropDuplicates(["tconst"]).select(
        "tconst", null_if_missing(F.col("primaryTitle")).alias("primary_title"),
        parse_year(F.col("startYear"), default=None).alias("start_year"),
        split_labels(F.col("genres")).alias("genres"))


def titles_upserted(store: DataFrame, basics: DataFrame) -> DataFrame:
    """The store with title, year and genres upserted; people lists and vectors untouched.

    Of a title stored more than once, the row with the smallest id is updated.
    New movies get a fresh id; their people lists and vector are null until
    those are loaded.
    """
    return merge_into_store(store, title_rows(basics), ("primary_title", "start_year", "genres"), first_only=True)


def upsert_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert movie titles, years and genres from the title dump into the store; returns the written store."""
    merged = titles_upserted(read_table(spark, tables_dir, "movie_store"),
                             read_table(spark, tables_dir, "title_basics"))
    return workspace.write_and_reload(merged, workspace.run_dir(spark, "upsert_titles"))


# Reference SQL for the title upsert.
UPSERT_TITLES_SQL = r"""
WITH inc AS (
  SELECT tconst,
         CASE WHEN primaryTitle IS NULL OR primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primary_title,
         TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(trim(startYear), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                                 THEN trim(startYear) END AS DOUBLE)) AS BIGINT) AS start_year,
         string_split(genres, ',') AS genres
  FROM (SELECT DISTINCT ON (tconst) * FROM title_basics
        WHERE titleType = 'movie' AND genres IS NOT NULL AND genres NOT IN ('', '\N')))
SELECT m.id, m.tconst,
       CASE WHEN i.tconst IS NULL THEN m.primary_title ELSE i.primary_title END AS primary_title,
       CASE WHEN i.tconst IS NULL THEN m.start_year ELSE i.start_year END AS start_year,
       CASE WHEN i.tconst IS NULL THEN m.genres ELSE i.genres END AS genres,
       m.directors, m.actors, m.embedding
FROM movie_store m LEFT JOIN inc i
  ON i.tconst = m.tconst AND m.id = (SELECT min(id) FROM movie_store s WHERE s.tconst = m.tconst)
UNION ALL
SELECT (SELECT COALESCE(max(id), 0) FROM movie_store) + row_number() OVER (ORDER BY i.tconst), i.tconst,
       i.primary_title, i.start_year, i.genres, NULL::VARCHAR[], NULL::VARCHAR[], NULL::FLOAT[]
FROM inc i WHERE i.tconst NOT IN (SELECT tconst FROM movie_store)
"""


def linked_people(links: DataFrame, names: DataFrame) -> DataFrame:
    """Dimension rows of the people in a link table: role, nconst, primary_name as stored."""
    known = cat.known_names(names).select("nconst", F.col("primaryName").alias("primary_name"))
    return links.select("role", "nconst").distinct().join(known, "nconst").select("role", "nconst", "primary_name")


def missing_links(links: DataFrame, stored: DataFrame) -> DataFrame:
    """The links that a stored link table does not hold yet."""
    return links.join(stored, ["tconst", "nconst", "role"], "left_anti")


def normalized_load(spark: SparkSession, tables_dir: str, stored_links: str | None = None) -> DataFrame:
    """Load the dumps in normalized form and return all movie-person links they hold.

    Writes the store with titles upserted, the dimensions of the linked people
    and the links to append: those that the link table at ``stored_links``, if
    given, does not hold yet.
    """
    basics, crew, principals, names = (read_table(spark, tables_dir, t) for t in (
        "title_basics", "title_crew", "title_principals", "name_basics"))
    out = workspace.run_dir(spark, "normalized_load")
    workspace.write_and_reload(titles_upserted(read_table(spark, tables_dir, "movie_store"), basics),
                               f"{out}/movie_store")
    links = workspace.write_and_reload(movie_links(basics, crew, principals, names), f"{out}/dump_links")
    linked_people(links, names).write.partitionBy("role").parquet(f"{out}/people")
    fresh = missing_links(links, spark.read.parquet(stored_links)) if stored_links else links
    fresh.write.parquet(f"{out}/new_links")
    return links


def sync_credit_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored links with those added that new dumps bring for stored movies; nothing is deleted.

    People credited in the dumps are first upserted into the stored people by id
    and role.  Writes the people, the links to append and how many there are.
    """
    crew, principals, names, stored_people, stored = (read_table(spark, tables_dir, t) for t in (
        "title_crew", "title_principals", "name_basics", "people_store", "credit_links"))
    movies = read_table(spark, tables_dir, "movie_store").select("tconst")
    directors = cat.director_credits(crew).select("tconst", "nconst", F.lit("director").alias("role"))
    actors = cat.first_n_cast(principals, 5).select("tconst", "nconst", F.lit("actor").alias("role"))
    credited = directors.unionByName(actors).join(movies, "tconst", "left_semi").distinct()

    out = workspace.run_dir(spark, "sync_credit_links")
    people = workspace.write_and_reload(
        upsert_by_key(stored_people.select("role", "nconst", "primary_name"), people_dimensions(crew, principals, names),
                      ["role", "nconst"]), f"{out}/people")
    known = credited.join(people, ["role", "nconst"], "left_semi").select("tconst", "nconst", "role")
    added = workspace.write_and_reload(missing_links(known, stored), f"{out}/new_links")
    added.groupBy("role").agg(F.count("*").alias("added")).write.parquet(f"{out}/report")
    return stored.select("tconst", "nconst", "role", F.lit(False).alias("added")).unionByName(
        added.withColumn("added", F.lit(True)))


# Reference SQL for the synchronised links.
SYNC_CREDIT_LINKS_SQL = "WITH " + _NAMES_CTE + r""",
c AS (
  SELECT tconst, trim(x) AS nconst, 'director' AS role FROM (
    SELECT tconst, unnest(string_split(directors, ',')) AS x FROM title_crew WHERE directors NOT IN ('', '\N'))
  WHERE trim(x) <> ''
  UNION SELECT tconst, nconst, 'actor' FROM (
    SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst) AS position
    FROM (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE category IN ('actor', 'actress')))
  WHERE position <= 5)
SELECT tconst, nconst, role, false AS added FROM credit_links
UNION ALL
SELECT tconst, nconst, role, true FROM c
WHERE tconst IN (SELECT tconst FROM movie_store)
  AND (nconst IN (SELECT nconst FROM names) OR (nconst, role) IN (SELECT (nconst, role) FROM people_store))
  AND (tconst, nconst, role) NOT IN (SELECT (tconst, nconst, role) FROM credit_links)
"""


def rebuilt_lists(movies: DataFrame, links: DataFrame, names: DataFrame) -> DataFrame:
    """Per movie, director and cast name lists from links, each sorted by code point; [] if none."""
    named = links.join(names, "nconst", "inner")
    lists = named.groupBy("tconst").agg(
        F.sort_array(F.collect_list(F.when(F.col("role") == "director", F.col("primaryName")))).alias("d"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "actor", F.col("primaryName")))).alias("c"))
    return movies.join(lists, "tconst", "left").select(
        "tconst", F.coalesce("d", _empty()).alias("directors"), F.coalesce("c", _empty()).alias("cast"))


def denormalize_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director and cast lists per kept movie, rebuilt from normalized links and dimensions."""
    basics, crew, principals, names = (read_table(spark, tables_dir, t) for t in (
        "title_basics", "title_crew", "title_principals", "name_basics"))
    links = movie_links(basics, crew, principals, names)
    movies = cat.movie_titles(basics).select("tconst")
    return rebuilt_lists(movies, links, cat.known_names(names))


# Reference SQL for lists rebuilt from links.
DENORMALIZE_CREDITS_SQL = "WITH " + _LINKS_CTE + r"""
SELECT m.tconst,
       COALESCE((SELECT list(n.primaryName ORDER BY n.primaryName) FROM links l JOIN names n USING (nconst)
                 WHERE l.tconst = m.tconst AND l.role = 'director'), []::VARCHAR[]) AS directors,
       COALESCE((SELECT list(n.primaryName ORDER BY n.primaryName) FROM links l JOIN names n USING (nconst)
                 WHERE l.tconst = m.tconst AND l.role = 'actor'), []::VARCHAR[]) AS "cast"
FROM movies m
"""
