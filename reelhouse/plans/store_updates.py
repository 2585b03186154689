"""Keeping the store current: feed parsing, upserts, change previews and vector import or export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import vectors as vec
from reelhouse.operators import feed as fd
from reelhouse.operators.merge import STORE_COLUMNS, merge_into_store
from reelhouse.sources import catalog_csv, workspace
from reelhouse.sources.tables import read_table

STORED_WIDTH = 73
UPDATED = ("primary_title", "start_year", "genres", "directors", "actors")


def parse_catalog_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered feed rows as typed rows: list columns and an integer year."""
    return fd.parse_feed(read_table(spark, tables_dir, "catalog_feed"))


# Reference SQL for feed parsing.
PARSE_CATALOG_FEED_SQL = r"""
SELECT seq, tconst, CASE WHEN primaryTitle = '' THEN NULL ELSE primaryTitle END AS primaryTitle,
       COALESCE(TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(trim(startYear), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                                           THEN trim(startYear) END AS DOUBLE)) AS BIGINT), 0) AS startYear,
       CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres,
       CASE WHEN directors IS NULL OR directors = '' THEN []::VARCHAR[] ELSE string_split(directors, '|') END AS directors,
       CASE WHEN actors IS NULL OR actors = '' THEN []::VARCHAR[] ELSE string_split(actors, '|') END AS actors
FROM (SELECT DISTINCT ON (seq) * FROM catalog_feed)
"""


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered after a newer change to the same title."""
    rows = fd.distinct_deliveries(read_table(spark, tables_dir, "catalog_feed")).select(
        "seq", "tconst", "updated_at")
    marked = fd.newest_before(rows, "tconst", "seq", "updated_at")
    return marked.where(F.col("newest_before") > F.col("updated_at")).select(
        "seq", "tconst", "updated_at", "newest_before")


# Reference SQL for late deliveries.
LATE_FEED_ROWS_SQL = r"""
SELECT seq, tconst, updated_at, newest_before FROM (
  SELECT seq, tconst, updated_at,
         max(updated_at) OVER (PARTITION BY tconst ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT DISTINCT ON (seq) * FROM catalog_feed))
WHERE newest_before > updated_at
"""


def merged_store(store: DataFrame, feed: DataFrame, width: int = STORED_WIDTH) -> DataFrame:
    """The store after applying the feed: highest-seq values, latest valid vector, fresh ids for new titles."""
    incoming = fd.incoming_values(feed, width)
    return merge_into_store(store, incoming, UPDATED, vector="embedding")


def save_catalog_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed into the store by tconst; write the merged store, rejects and a change report.

    Returns the merged store as written (never over the table being read).
    """
    store = read_table(spark, tables_dir, "movie_store")
    feed = read_table(spark, tables_dir, "catalog_feed")
    out = workspace.run_dir(spark, "save_catalog_to_store")
    fd.rejected_vectors(feed, STORED_WIDTH).write.parquet(f"{out}/rejected_vectors")
    merged = workspace.write_and_reload(merged_store(store, feed), f"{out}/movie_store")
    change_counts(store, fd.incoming_values(feed, STORED_WIDTH)).write.parquet(f"{out}/report")
    return merged


def change_counts(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows inserted, stored rows updated and stored rows left unchanged by an upsert."""
    keys = incoming.select("tconst", F.lit(True).alias("_in"))
    stored = store.select("tconst").join(keys, "tconst", "left").agg(
        F.count_if(F.col("_in").isNotNull()).alias("updated"),
        F.count_if(F.col("_in").isNull()).alias("unchanged"))
    inserted = keys.join(store.select("tconst"), "tconst", "left_anti").agg(
        F.count(F.lit(1)).alias("inserted"))
    return stored.withColumn("inserted", inserted.scalar())


_INCOMING_CTE = r"""
f AS (SELECT DISTINCT ON (seq) * FROM catalog_feed),
agg AS (SELECT tconst,
               arg_max({'t': primaryTitle, 'y': startYear, 'g': genres, 'd': directors, 'a': actors}, seq) AS l,
               arg_max(embedding, seq) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 73) AS v
        FROM f GROUP BY tconst),
inc AS (SELECT tconst, CASE WHEN l.t = '' THEN NULL ELSE l.t END AS primary_title,
               TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(trim(l.y), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                                       THEN trim(l.y) END AS DOUBLE)) AS BIGINT) AS start_year,
               CASE WHEN l.g IS NULL OR l.g = '' THEN []::VARCHAR[] ELSE string_split(l.g, '|') END AS genres,
               CASE WHEN l.d IS NULL OR l.d = '' THEN []::VARCHAR[] ELSE string_split(l.d, '|') END AS directors,
               CASE WHEN l.a IS NULL OR l.a = '' THEN []::VARCHAR[] ELSE string_split(l.a, '|') END AS actors,
               v AS embedding
        FROM agg)
"""

# Reference SQL for the store after the feed upsert.
SAVE_CATALOG_TO_STORE_SQL = "WITH " + _INCOMING_CTE + r"""
SELECT m.id, m.tconst,
       CASE WHEN i.tconst IS NULL THEN m.primary_title ELSE i.primary_title END AS primary_title,
       CASE WHEN i.tconst IS NULL THEN m.start_year ELSE i.start_year END AS start_year,
       CASE WHEN i.tconst IS NULL THEN m.genres ELSE i.genres END AS genres,
       CASE WHEN i.tconst IS NULL THEN m.directors ELSE i.directors END AS directors,
       CASE WHEN i.tconst IS NULL THEN m.actors ELSE i.actors END AS actors,
       COALESCE(i.embedding, m.embedding) AS embedding
FROM movie_store m LEFT JOIN inc i USING (tconst)
UNION ALL
SELECT (SELECT COALESCE(max(id), 0) FROM movie_store) + row_number() OVER (ORDER BY i.tconst) AS id,
       i.tconst, i.primary_title, i.start_year, i.genres, i.directors, i.actors, i.embedding
FROM inc i WHERE i.tconst NOT IN (SELECT tconst FROM movie_store)
"""

CHANGES = ("insert", "update", "unchanged", "untouched")


def store_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of an upsert: titles inserted, really updated, updated to the same values, untouched."""
    store = read_table(spark, tables_dir, "movie_store")
    incoming = fd.incoming_values(read_table(spark, tables_dir, "catalog_feed"), STORED_WIDTH)
    inc = incoming.select("tconst", *[F.col(c).alias(f"_in_{c}") for c in (*UPDATED, "embedding")],
                          F.lit(True).alias("_incoming"))
    differs = F.lit(False)
    for c in UPDATED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    differs = differs | (F.col("_in_embedding").isNotNull()
                         & ~F.col("embedding").eqNullSafe(F.col("_in_embedding")))
    per_row = store.join(inc, "tconst", "full").select(
        "tconst", F.col("id").isNotNull().alias("_stored"),
        F.coalesce("_incoming", F.lit(False)).alias("_in"), differs.alias("_diff"))
    per_title = per_row.groupBy("tconst").agg(
        F.max("_stored").alias("s"), F.max("_in").alias("i"), F.max(F.col("_diff") & F.col("_stored")).alias("d"))
    change = (F.when(~F.col("s"), "insert").when(~F.col("i"), "untouched")
              .when(F.col("d"), "update").otherwise("unchanged"))
    counts = per_title.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("titles"))
    labels = spark.createDataFrame([(c,) for c in CHANGES], "change string")
    return labels.join(F.broadcast(counts), "change", "left").select(
        "change", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))


# Reference SQL for the change preview.
STORE_CHANGE_SUMMARY_SQL = "WITH " + _INCOMING_CTE + r""",
per_title AS (
  SELECT COALESCE(m.tconst, i.tconst) AS tconst, bool_or(m.id IS NOT NULL) AS s, bool_or(i.tconst IS NOT NULL) AS inc,
         bool_or(m.id IS NOT NULL AND i.tconst IS NOT NULL AND (
            m.primary_title IS DISTINCT FROM i.primary_title OR m.start_year IS DISTINCT FROM i.start_year
            OR m.genres IS DISTINCT FROM i.genres OR m.directors IS DISTINCT FROM i.directors
            OR m.actors IS DISTINCT FROM i.actors
            OR (i.embedding IS NOT NULL AND m.embedding IS DISTINCT FROM i.embedding))) AS d
  FROM movie_store m FULL JOIN inc i ON m.tconst = i.tconst GROUP BY 1),
c AS (SELECT CASE WHEN NOT s THEN 'insert' WHEN NOT inc THEN 'untouched' WHEN d THEN 'update' ELSE 'unchanged' END AS change,
             count(*) AS titles FROM per_title GROUP BY 1)
SELECT l.change, COALESCE(c.titles, 0) AS titles
FROM (VALUES ('insert'), ('update'), ('unchanged'), ('untouched')) l(change) LEFT JOIN c USING (change)
"""


def imported_vectors(dump: DataFrame, width: int = STORED_WIDTH) -> DataFrame:
    """Per tconst, the highest-seq dump row parsed, with status ok, wrong_width or bad_format."""
    rows = dump.dropDuplicates(["seq"])
    latest = rows.groupBy("tconst").agg(F.max_by("embedding", "seq").alias("text"))
    parsed = latest.select("tconst", vec.parse_vector_text(F.col("text")).alias("embedding"))
    size = F.size("embedding")
    status = (F.when(F.col("embedding").isNull(), "bad_format")
              .when(size != width, "wrong_width").otherwise("ok"))
    return parsed.select("tconst", "embedding", F.when(F.col("embedding").isNotNull(), size)
                         .cast("int").alias("width"), status.alias("status"))


def import_vector_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text dump as typed vectors, latest row per title; malformed and wrong-width rows set aside."""
    imported = imported_vectors(read_table(spark, tables_dir, "vector_dump"))
    out = workspace.run_dir(spark, "import_vector_dump")
    written = workspace.write_and_reload(imported, f"{out}/imported", partition_by=["status"])
    return written.select("tconst", "embedding", "width", "status")


# Reference SQL for the dump import.
IMPORT_VECTOR_DUMP_SQL = r"""
WITH latest AS (SELECT tconst, arg_max_null(embedding, seq) AS t FROM (SELECT DISTINCT ON (seq) * FROM vector_dump) GROUP BY tconst),
num AS (SELECT '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?' AS n),
checked AS (SELECT tconst, t, COALESCE(regexp_matches(trim(t), '^\[\s*' || n || '\s*(,\s*' || n || '\s*)*\]$'), false) AS ok
            FROM latest, num),
parsed AS (SELECT tconst, CASE WHEN ok THEN list_transform(string_split(trim(t)[2:-2], ','), lambda x: CAST(trim(x) AS FLOAT)) END AS embedding
           FROM checked)
SELECT tconst, embedding, len(embedding)::INTEGER AS width,
       CASE WHEN embedding IS NULL THEN 'bad_format' WHEN len(embedding) <> 73 THEN 'wrong_width' ELSE 'ok' END AS status
FROM parsed
"""


def refresh_item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors replaced by the valid imported ones, by title; nothing inserted or deleted.

    Writes the refreshed store and a report of dump titles with no stored movie.
    """
    store = read_table(spark, tables_dir, "movie_store")
    ok = imported_vectors(read_table(spark, tables_dir, "vector_dump")).where(
        F.col("status") == "ok").select("tconst", F.col("embedding").alias("_new"))
    out = workspace.run_dir(spark, "refresh_item_vectors")
    ok.join(store.select("tconst"), "tconst", "left_anti").select("tconst").write.parquet(
        f"{out}/unknown_titles")
    refreshed = store.join(ok, "tconst", "left").select(
        *[F.coalesce("_new", "embedding").alias("embedding") if c == "embedding" else F.col(c)
          for c in STORE_COLUMNS])
    return workspace.write_and_reload(refreshed, f"{out}/movie_store")


# Reference SQL for the refreshed store.
REFRESH_ITEM_VECTORS_SQL = r"""
WITH imp AS (""" + IMPORT_VECTOR_DUMP_SQL.strip().replace("WITH latest", "WITH latest", 1) + r""")
SELECT m.id, m.tconst, m.primary_title, m.start_year, m.genres, m.directors, m.actors,
       COALESCE(i.embedding, m.embedding) AS embedding
FROM movie_store m LEFT JOIN (SELECT * FROM imp WHERE status = 'ok') i USING (tconst)
"""


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog as headed CSV with pipe-joined lists; returns the file as read back."""
    store = read_table(spark, tables_dir, "movie_store")
    rows = catalog_csv.catalog_text_rows(store, title="primary_title", year="start_year")
    path = workspace.run_dir(spark, "export_catalog_csv") + "/catalog_csv"
    catalog_csv.write_catalog_csv(rows, path)
    return catalog_csv.read_catalog_text(spark, path)


# Reference SQL for the exported rows.
EXPORT_CATALOG_CSV_SQL = r"""
SELECT tconst, primary_title AS primaryTitle, start_year AS startYear,
       COALESCE(array_to_string(list_filter(genres, lambda x: x IS NOT NULL AND x <> 'nan'), '|'), '') AS genres,
       COALESCE(array_to_string(list_filter(directors, lambda x: x IS NOT NULL AND x <> 'nan'), '|'), '') AS directors,
       COALESCE(array_to_string(list_filter(actors, lambda x: x IS NOT NULL AND x <> 'nan'), '|'), '') AS actors
FROM movie_store
"""
