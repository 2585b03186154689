"""Catalog jobs over the raw dumps: build, cast cap, de-duplication and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing
from reelhouse.operators import catalog as cat
from reelhouse.sources import catalog_csv, workspace
from reelhouse.sources.tables import read_table


def _dumps(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, t)
                 for t in ("title_basics", "title_crew", "title_principals", "name_basics"))


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per credited movie, written as a table and as headed CSV.

    Returns the written table: tconst, primaryTitle, startYear, genres,
    directors, actors.
    """
    catalog = cat.build_catalog(*_dumps(spark, tables_dir))
    out = workspace.run_dir(spark, "build_catalog")
    written = workspace.write_and_reload(catalog, f"{out}/catalog")
    catalog_csv.write_catalog_csv(catalog_csv.catalog_text_rows(written), f"{out}/catalog_csv")
    return written


def build_catalog_from_dumps(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """The catalog built from the four tab-separated dumps of a folder, written as table and CSV."""
    from reelhouse.sources.dumps import read_dumps
    d = read_dumps(spark, dumps_dir)
    built = cat.build_catalog(d["title_basics"], d["title_crew"], d["title_principals"], d["name_basics"])
    out = workspace.run_dir(spark, "build_catalog_from_dumps")
    written = workspace.write_and_reload(built, f"{out}/catalog")
    catalog_csv.write_catalog_csv(catalog_csv.catalog_text_rows(written), f"{out}/catalog_csv")
    return written


# Reference SQL for the catalog build, over the four dumps.
BUILD_CATALOG_SQL = r"""
WITH movies AS (
  SELECT tconst,
         CASE WHEN primaryTitle IS NULL OR primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primaryTitle,
         COALESCE(TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(trim(startYear), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                                           THEN trim(startYear) END AS DOUBLE)) AS BIGINT), 0) AS startYear,
         string_split(genres, ',') AS genres
  FROM (SELECT DISTINCT ON (tconst) * FROM title_basics
        WHERE titleType = 'movie' AND genres IS NOT NULL AND genres NOT IN ('', '\N'))
),
names AS (
  SELECT DISTINCT ON (nconst) nconst, primaryName FROM name_basics
  WHERE primaryName IS NOT NULL AND primaryName NOT IN ('', '\N')
),
dir_ids AS (
  SELECT tconst, pos, trim(id) AS nconst FROM (
    SELECT tconst, unnest(string_split(directors, ',')) AS id,
           generate_subscripts(string_split(directors, ','), 1) AS pos
    FROM (SELECT DISTINCT ON (tconst) tconst, directors FROM title_crew)
    WHERE directors IS NOT NULL AND directors NOT IN ('', '\N'))
  WHERE trim(id) NOT IN ('', '\N')
),
dirs AS (
  SELECT d.tconst, list(n.primaryName ORDER BY d.pos) AS directors
  FROM dir_ids d JOIN names n ON n.nconst = d.nconst GROUP BY d.tconst
),
cast_ranked AS (
  SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst) AS position
  FROM (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE category IN ('actor', 'actress'))
),
acts AS (
  SELECT c.tconst, list(n.primaryName ORDER BY c.position) AS actors
  FROM cast_ranked c JOIN names n ON n.nconst = c.nconst WHERE c.position <= 5 GROUP BY c.tconst
)
SELECT m.tconst, m.primaryTitle, m.startYear, m.genres,
       COALESCE(d.directors, []::VARCHAR[]) AS directors, COALESCE(a.actors, []::VARCHAR[]) AS actors
FROM movies m LEFT JOIN dirs d USING (tconst) LEFT JOIN acts a USING (tconst)
WHERE len(COALESCE(d.directors, [])) > 0 OR len(COALESCE(a.actors, [])) > 0
"""


def first_five_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's first five acting credits in credit order: tconst, position, nconst."""
    return cat.first_n_cast(read_table(spark, tables_dir, "title_principals"), 5)


# Reference SQL for the first five acting credits per title.
FIRST_FIVE_CAST_SQL = r"""
SELECT tconst, position::INTEGER AS position, nconst FROM (
  SELECT tconst, nconst, row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst) AS position
  FROM (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE category IN ('actor', 'actress')))
WHERE position <= 5
"""


def dedupe_raw_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title dump with each tconst once, all columns as stored; written as a table."""
    titles = cat.distinct_titles(read_table(spark, tables_dir, "title_basics"))
    return workspace.write_and_reload(titles, workspace.run_dir(spark, "dedupe_raw_titles"))


# Reference SQL for the de-duplicated title dump.
DEDUPE_RAW_TITLES_SQL = r"""
SELECT DISTINCT ON (tconst) tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
       endYear, runtimeMinutes, genres
FROM title_basics
"""


def title_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles per raw type, and how many of them carry genres."""
    titles = cat.distinct_titles(read_table(spark, tables_dir, "title_basics").select(
        "tconst", "titleType", "genres"))
    return titles.groupBy(F.col("titleType").alias("title_type")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(~is_missing(F.col("genres")), 1)).alias("with_genres"))


# Reference SQL for title counts per type.
TITLE_TYPE_COUNTS_SQL = r"""
SELECT titleType AS title_type, count(*) AS titles,
       count(*) FILTER (WHERE genres IS NOT NULL AND genres NOT IN ('', '\N')) AS with_genres
FROM (SELECT DISTINCT ON (tconst) * FROM title_basics) GROUP BY titleType
"""

REJECT_REASONS = ("not_movie", "missing_genres", "no_credits", "kept")


def catalog_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct raw titles the catalog keeps, and why the rest are dropped."""
    basics, crew, principals, names = _dumps(spark, tables_dir)
    kept = cat.build_catalog(basics, crew, principals, names).select(
        "tconst", F.lit(True).alias("_kept"))
    titles = cat.distinct_titles(basics.select("tconst", "titleType", "genres"))
    reason = (F.when(F.col("titleType") != "movie", "not_movie")
              .when(is_missing(F.col("genres")), "missing_genres")
              .when(F.col("_kept"), "kept").otherwise("no_credits"))
    counts = titles.join(kept, "tconst", "left").groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("titles"))
    reasons = spark.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))


def orphan_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew and principal rows whose title is missing from the title dump, counted per title."""
    basics = read_table(spark, tables_dir, "title_basics").select("tconst")
    crew = read_table(spark, tables_dir, "title_crew").dropDuplicates(["tconst"]).select(
        F.lit("crew").alias("source"), "tconst")
    principals = read_table(spark, tables_dir, "title_principals").dropDuplicates(
        ["tconst", "ordering", "nconst"]).select(F.lit("principals").alias("source"), "tconst")
    refs = crew.unionByName(principals).join(basics, "tconst", "left_anti")
    return refs.groupBy("source", "tconst").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL for credit rows whose title is unknown.
ORPHAN_CREDITS_SQL = r"""
SELECT source, tconst, count(*) AS rows FROM (
  SELECT 'crew' AS source, tconst FROM (SELECT DISTINCT * FROM title_crew)
  UNION ALL
  SELECT 'principals' AS source, tconst FROM (SELECT DISTINCT * FROM title_principals)
) r WHERE tconst NOT IN (SELECT tconst FROM title_basics)
GROUP BY source, tconst
"""


def unresolved_credit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited person ids without a usable name, with their reference counts per source.

    References are counted per (id, source) before the name lookup, so the
    join sees one row per id and a heavily credited person is pre-aggregated
    on the map side.
    """
    crew = read_table(spark, tables_dir, "title_crew").dropDuplicates(["tconst"])
    principals = read_table(spark, tables_dir, "title_principals").dropDuplicates(
        ["tconst", "ordering", "nconst"])
    refs = (crew.select(F.lit("director").alias("source"),
                        F.explode(cat.split_ids(F.col("directors"))).alias("nconst"))
            .unionByName(crew.select(F.lit("writer").alias("source"),
                                     F.explode(cat.split_ids(F.col("writers"))).alias("nconst")))
            .unionByName(principals.select(F.lit("principal").alias("source"), "nconst")))
    counts = refs.groupBy("nconst", "source").agg(F.count(F.lit(1)).alias("refs"))
    names = read_table(spark, tables_dir, "name_basics").groupBy("nconst").agg(
        F.max(~is_missing(F.col("primaryName"))).alias("_named"))
    joined = counts.join(names, "nconst", "left").where(~F.coalesce("_named", F.lit(False)))
    reason = F.when(F.col("_named").isNull(), "no_row").otherwise("missing_name")
    return joined.select("nconst", "source", reason.alias("reason"), "refs")


# Reference SQL for unresolved person ids.
UNRESOLVED_CREDIT_IDS_SQL = r"""
WITH crew AS (SELECT DISTINCT ON (tconst) * FROM title_crew),
refs AS (
  SELECT 'director' AS source, trim(unnest(string_split(directors, ','))) AS nconst FROM crew WHERE directors IS NOT NULL
  UNION ALL
  SELECT 'writer' AS source, trim(unnest(string_split(writers, ','))) AS nconst FROM crew WHERE writers IS NOT NULL
  UNION ALL
  SELECT 'principal' AS source, nconst FROM (SELECT DISTINCT tconst, ordering, nconst FROM title_principals)
),
counts AS (SELECT nconst, source, count(*) AS refs FROM refs WHERE nconst NOT IN ('', '\N') GROUP BY ALL),
names AS (
  SELECT nconst, bool_or(primaryName IS NOT NULL AND primaryName NOT IN ('', '\N')) AS named
  FROM name_basics GROUP BY nconst
)
SELECT c.nconst, c.source, CASE WHEN n.named IS NULL THEN 'no_row' ELSE 'missing_name' END AS reason, c.refs
FROM counts c LEFT JOIN names n USING (nconst) WHERE NOT COALESCE(n.named, false)
"""


def namesake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names held by two or more person ids, with those ids."""
    names = cat.known_names(read_table(spark, tables_dir, "name_basics"))
    grouped = names.groupBy(F.col("primaryName").alias("primary_name")).agg(
        F.sort_array(F.collect_set("nconst")).alias("ids"))
    return grouped.select("primary_name", "ids", F.size("ids").cast("bigint").alias("people")).where(
        F.col("people") >= 2)


# Reference SQL for shared display names.
NAMESAKE_REPORT_SQL = r"""
SELECT primaryName AS primary_name, list(DISTINCT nconst ORDER BY nconst) AS ids, count(DISTINCT nconst) AS people
FROM name_basics WHERE primaryName IS NOT NULL AND primaryName NOT IN ('', '\N')
GROUP BY primaryName HAVING count(DISTINCT nconst) >= 2
"""


# Reference SQL for the reject summary (the catalog rows as in the build SQL).
CATALOG_REJECT_SUMMARY_SQL = "WITH catalog AS (" + BUILD_CATALOG_SQL + r"""),
t AS (SELECT DISTINCT ON (tconst) tconst, titleType, genres FROM title_basics),
r AS (SELECT CASE WHEN titleType <> 'movie' THEN 'not_movie'
                  WHEN genres IS NULL OR genres IN ('', '\N') THEN 'missing_genres'
                  WHEN tconst IN (SELECT tconst FROM catalog) THEN 'kept' ELSE 'no_credits' END AS reason
      FROM t)
SELECT l.reason, COALESCE(c.titles, 0)::BIGINT AS titles
FROM (VALUES ('not_movie'), ('missing_genres'), ('no_credits'), ('kept')) l(reason)
LEFT JOIN (SELECT reason, count(*) AS titles FROM r GROUP BY reason) c USING (reason)
"""
