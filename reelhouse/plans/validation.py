"""Input validation: each dump, the feed and the request log checked before use, with reasons.

Every check is a column rule or a keyed count; nothing is dropped from the
inputs.  Jobs that quarantine write the flagged keys with their reasons beside
their run, so a loader can skip or repair those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import DECIMAL_PATTERN, is_missing
from reelhouse.operators.requests import MAX_K
from reelhouse.sources import workspace
from reelhouse.sources.tables import read_table

# Title types the dump may use, in their exact spelling.
TITLE_TYPES = ("movie", "short", "tvEpisode", "tvSeries", "tvMovie", "tvMiniSeries", "tvShort",
               "tvSpecial", "tvPilot", "video", "videoGame")
# Credit categories the dump may use, in their exact spelling.
CATEGORIES = ("actor", "actress", "director", "writer", "producer", "composer", "cinematographer",
              "editor", "self", "archive_footage", "archive_sound", "production_designer", "casting_director")
# Width of a usable item vector.
VECTOR_WIDTH = 73
# White space around a name, in any script.
_PADDED = r"(?U)^\s|\s$"


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """The names of the checks that apply to a row."""
    found = F.array(*[F.when(F.coalesce(applies, F.lit(False)), F.lit(name)) for name, applies in checks])
    return F.explode(F.array_compact(found))


def _keyed_reasons(df: DataFrame, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows per (key, reason): dump rows with the problem, and surplus rows of a repeated key."""
    flagged = df.select(key, _reasons(checks).alias("reason")).groupBy(key, "reason").agg(
        F.count("*").alias("rows"))
    repeated = df.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(
        key, F.lit("repeated").alias("reason"), (F.col("n") - 1).alias("rows"))
    return repeated.unionByName(flagged)


def _is_number(c: Column) -> Column:
    return F.trim(c).rlike(DECIMAL_PATTERN)


def validate_title_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with repeated rows or with unreadable, unknown or missing fields, per reason.

    Writes the flagged titles with their reasons as a quarantine table, and one
    copy of each title as the table to go on with.
    """
    basics = read_table(spark, tables_dir, "title_basics")
    found = _keyed_reasons(basics, "tconst", [
        ("missing_title", is_missing(F.col("primaryTitle"))),
        ("bad_year", ~is_missing(F.col("startYear")) & ~_is_number(F.col("startYear"))),
        ("missing_genres", is_missing(F.col("genres"))),
        ("unknown_type", ~F.coalesce(F.col("titleType").isin(*TITLE_TYPES), F.lit(False))),
    ])
    out = workspace.run_dir(spark, "validate_title_dump")
    basics.dropDuplicates(["tconst"]).write.parquet(f"{out}/titles")
    return workspace.write_and_reload(found, f"{out}/quarantine")


# Reference SQL for the title dump's problems.
VALIDATE_TITLE_DUMP_SQL = r"""
SELECT tconst, 'repeated' AS reason, count(*) - 1 AS rows FROM title_basics GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT tconst, 'missing_title', count(*) FROM title_basics
WHERE primaryTitle IS NULL OR primaryTitle IN ('', '\N') GROUP BY tconst
UNION ALL SELECT tconst, 'bad_year', count(*) FROM title_basics
WHERE startYear NOT IN ('', '\N') AND NOT regexp_matches(trim(startYear), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') GROUP BY tconst
UNION ALL SELECT tconst, 'missing_genres', count(*) FROM title_basics
WHERE genres IS NULL OR genres IN ('', '\N') GROUP BY tconst
UNION ALL SELECT tconst, 'unknown_type', count(*) FROM title_basics
WHERE titleType IS NULL OR titleType NOT IN ('movie', 'short', 'tvEpisode', 'tvSeries', 'tvMovie', 'tvMiniSeries',
  'tvShort', 'tvSpecial', 'tvPilot', 'video', 'videoGame') GROUP BY tconst
"""


def validate_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of credit problems per reason, with the titles they touch; every reason has a row.

    Writes the offending credits with their reasons as a quarantine table.
    """
    principals = read_table(spark, tables_dir, "title_principals")
    copies = principals.groupBy(*principals.columns).agg(F.count("*").alias("copies"))
    titles = read_table(spark, tables_dir, "title_basics").select("tconst").distinct().withColumn("known_title", F.lit(True))
    people = read_table(spark, tables_dir, "name_basics").select("nconst").distinct().withColumn("known_person", F.lit(True))
    positions = copies.groupBy("tconst", "ordering").agg(
        (F.min("nconst") != F.max("nconst")).alias("clash")).where("clash")
    checked = copies.join(titles, "tconst", "left").join(people, "nconst", "left").join(
        positions, ["tconst", "ordering"], "left")
    reasons = {
        "repeated": F.col("copies") > 1,
        "position_clash": F.col("clash"),
        "unknown_title": F.col("known_title").isNull(),
        "unknown_person": F.col("known_person").isNull(),
        "unknown_category": ~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False)),
    }
    out = workspace.run_dir(spark, "validate_principals")
    offending = workspace.write_and_reload(
        checked.select(*principals.columns, "copies", _reasons(list(reasons.items())).alias("reason")), f"{out}/quarantine")
    surplus = F.when(F.col("reason") == "repeated", F.col("copies") - 1).otherwise(1)
    counted = offending.groupBy("reason").agg(
        F.sum(surplus).alias("rows"), F.countDistinct("tconst").alias("titles"))
    every = spark.createDataFrame([(r,) for r in reasons], "reason string")
    return every.join(counted, "reason", "left").fillna(0, ["rows", "titles"])


# Reference SQL for the credit dump's problems.
VALIDATE_PRINCIPALS_SQL = r"""
WITH c AS (SELECT *, count(*) AS copies FROM title_principals GROUP BY ALL),
clash AS (SELECT tconst, ordering FROM c GROUP BY ALL HAVING count(DISTINCT nconst) > 1)
SELECT 'repeated' AS reason, COALESCE(sum(copies - 1), 0)::BIGINT AS rows, count(DISTINCT tconst) AS titles FROM c WHERE copies > 1
UNION ALL SELECT 'position_clash', count(*), count(DISTINCT tconst) FROM c JOIN clash USING (tconst, ordering)
UNION ALL SELECT 'unknown_title', count(*), count(DISTINCT tconst) FROM c WHERE tconst NOT IN (SELECT tconst FROM title_basics)
UNION ALL SELECT 'unknown_person', count(*), count(DISTINCT tconst) FROM c WHERE nconst NOT IN (SELECT nconst FROM name_basics)
UNION ALL SELECT 'unknown_category', count(*), count(DISTINCT tconst) FROM c
WHERE category NOT IN ('actor', 'actress', 'director', 'writer', 'producer', 'composer', 'cinematographer', 'editor',
  'self', 'archive_footage', 'archive_sound', 'production_designer', 'casting_director')
"""


def validate_name_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with repeated rows, missing, padded or unexportable names, or bad birth years, per reason.

    Writes the flagged people with their reasons as a quarantine table.
    """
    names = read_table(spark, tables_dir, "name_basics")
    found = _keyed_reasons(names, "nconst", [
        ("missing_name", is_missing(F.col("primaryName"))),
        ("padded_name", F.col("primaryName").rlike(_PADDED)),
        ("pipe_in_name", F.col("primaryName").contains("|")),
        ("bad_birth_year", ~is_missing(F.col("birthYear")) & ~F.col("birthYear").rlike(r"\A[0-9]{4}\z")),
    ])
    return workspace.write_and_reload(found, workspace.run_dir(spark, "validate_name_dump") + "/quarantine")


# Reference SQL for the people dump's problems.
VALIDATE_NAME_DUMP_SQL = r"""
SELECT nconst, 'repeated' AS reason, count(*) - 1 AS rows FROM name_basics GROUP BY nconst HAVING count(*) > 1
UNION ALL SELECT nconst, 'missing_name', count(*) FROM name_basics
WHERE primaryName IS NULL OR primaryName IN ('', '\N') GROUP BY nconst
UNION ALL SELECT nconst, 'padded_name', count(*) FROM name_basics
WHERE regexp_matches(primaryName, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$') GROUP BY nconst
UNION ALL SELECT nconst, 'pipe_in_name', count(*) FROM name_basics WHERE contains(primaryName, '|') GROUP BY nconst
UNION ALL SELECT nconst, 'bad_birth_year', count(*) FROM name_basics
WHERE birthYear NOT IN ('', '\N') AND NOT regexp_full_match(birthYear, '[0-9]{4}') GROUP BY nconst
"""


def validate_catalog_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed deliveries that were repeated or hold an unusable title, year or vector, per reason.

    Writes the flagged deliveries with their reasons as a quarantine table.
    """
    feed = read_table(spark, tables_dir, "catalog_feed")
    once = feed.dropDuplicates(["seq"]).select("seq", _reasons([
        ("missing_title", F.col("primaryTitle").isNull() | (F.col("primaryTitle") == "")),
        ("bad_year", (F.col("startYear") != "") & ~_is_number(F.col("startYear"))),
        ("wrong_width", F.col("embedding").isNotNull() & (F.size("embedding") != VECTOR_WIDTH)),
        ("nan_in_vector", F.exists("embedding", F.isnan)),
    ]).alias("reason"), F.lit(1).cast("long").alias("rows"))
    again = feed.groupBy("seq").agg((F.count("*") - 1).alias("rows")).where("rows > 0").select(
        "seq", F.lit("redelivered").alias("reason"), "rows")
    return workspace.write_and_reload(
        again.unionByName(once), workspace.run_dir(spark, "validate_catalog_feed") + "/quarantine")


# Reference SQL for the feed's problems.
VALIDATE_CATALOG_FEED_SQL = r"""
WITH f AS (SELECT DISTINCT ON (seq) * FROM catalog_feed)
SELECT seq, 'redelivered' AS reason, count(*) - 1 AS rows FROM catalog_feed GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT seq, 'missing_title', 1 FROM f WHERE primaryTitle IS NULL OR primaryTitle = ''
UNION ALL SELECT seq, 'bad_year', 1 FROM f
WHERE startYear <> '' AND NOT regexp_matches(trim(startYear), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
UNION ALL SELECT seq, 'wrong_width', 1 FROM f WHERE len(embedding) <> 73
UNION ALL SELECT seq, 'nan_in_vector', 1 FROM f WHERE len(list_filter(embedding, lambda x: isnan(x))) > 0
"""


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests the service would reject: limit out of range, missing input or unknown seed movie."""
    requests = read_table(spark, tables_dir, "rec_requests")
    known = read_table(spark, tables_dir, "movie_store").select(F.col("tconst").alias("seed_tconst")).distinct().withColumn(
        "known", F.lit(True))
    by_seed, by_text = F.col("kind").isin("similar", "details"), F.col("kind").isin("text", "search")
    return requests.join(known, "seed_tconst", "left").select("request_id", _reasons([
        ("bad_limit", ~F.col("k").between(1, MAX_K)),
        ("missing_input", by_seed & F.col("seed_tconst").isNull() | by_text & F.col("query").isNull()),
        ("unknown_seed", by_seed & F.col("seed_tconst").isNotNull() & F.col("known").isNull()),
    ]).alias("reason"))


# Reference SQL for invalid requests.
VALIDATE_REQUESTS_SQL = r"""
SELECT request_id, 'bad_limit' AS reason FROM rec_requests WHERE k NOT BETWEEN 1 AND 50
UNION ALL SELECT request_id, 'missing_input' FROM rec_requests
WHERE kind IN ('similar', 'details') AND seed_tconst IS NULL OR kind IN ('text', 'search') AND query IS NULL
UNION ALL SELECT request_id, 'unknown_seed' FROM rec_requests
WHERE kind IN ('similar', 'details') AND seed_tconst NOT IN (SELECT tconst FROM movie_store)
"""
