"""Statistics and audits over the stored movie table and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import vectors as vec
from reelhouse.operators import lists
from reelhouse.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_store")


def genre_counts(store: DataFrame) -> DataFrame:
    """Every element of every non-empty genres list, counted per label (null elements under null)."""
    labels = store.where(F.size("genres") > 0).select(F.explode("genres").alias("genre"))
    return labels.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))


def _top_genres(store: DataFrame, k: int) -> DataFrame:
    order = [F.desc("count"), F.asc_nulls_last("genre")]
    return lists.ranked_top(genre_counts(store), k, order).select("rank", "genre", "count")


def popular_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent genre labels: rank, genre, count."""
    return _top_genres(_store(spark, tables_dir), 10)


# Reference SQL for the ten most frequent genre labels.
POPULAR_GENRES_SQL = r"""
SELECT (row_number() OVER (ORDER BY count DESC, genre ASC NULLS LAST))::INTEGER AS rank, genre, count
FROM (SELECT g AS genre, count(*) AS count
      FROM (SELECT unnest(genres) AS g FROM movie_store WHERE len(genres) > 0) GROUP BY g)
QUALIFY rank <= 10
"""


def system_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored movie count beside the five most frequent genres."""
    store = _store(spark, tables_dir)
    total = store.select(F.count(F.lit(1))).scalar()
    return _top_genres(store, 5).withColumn("total_movies", total)


# Reference SQL for the statistics endpoint.
SYSTEM_STATS_SQL = r"""
SELECT (row_number() OVER (ORDER BY count DESC, genre ASC NULLS LAST))::INTEGER AS rank, genre, count,
       (SELECT count(*) FROM movie_store) AS total_movies
FROM (SELECT g AS genre, count(*) AS count
      FROM (SELECT unnest(genres) AS g FROM movie_store WHERE len(genres) > 0) GROUP BY g)
QUALIFY rank <= 5
"""


def vocabulary(store: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty genre labels."""
    labels = store.select(F.explode("genres").alias("genre"))
    return labels.where(F.col("genre").isNotNull() & (F.col("genre") != "")).distinct()


def genre_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct genre labels with their 0-based position in the genre block."""
    from pyspark.sql import Window
    vocab = vocabulary(_store(spark, tables_dir))
    # The vocabulary is the genre block's width, small by nature; one ordered pass numbers it.
    position = (F.row_number().over(Window.orderBy("genre")) - 1).cast("int")
    return vocab.select(position.alias("position"), "genre")


# Reference SQL for the genre vocabulary.
GENRE_VOCABULARY_SQL = r"""
SELECT (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS position, genre
FROM (SELECT DISTINCT g AS genre FROM (SELECT unnest(genres) AS g FROM movie_store)
      WHERE g IS NOT NULL AND g <> '')
"""


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of the stored start years; missing years do not count, zeros do."""
    return _store(spark, tables_dir).agg(
        F.min("start_year").alias("year_min"), F.max("start_year").alias("year_max"))


# Reference SQL for the year range.
YEAR_RANGE_SQL = r"""
SELECT min(start_year) AS year_min, max(start_year) AS year_max FROM movie_store
"""


def genre_counts_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies per (release decade, genre); unknown years under a null decade."""
    store = _store(spark, tables_dir)
    decade = F.when(F.col("start_year") > 0, F.col("start_year") - F.col("start_year") % 10)
    rows = store.select(decade.alias("decade"), F.explode(lists.distinct_elements(F.col("genres")))
                        .alias("genre"))
    return rows.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("movies"))


# Reference SQL for genre counts per decade.
GENRE_COUNTS_BY_DECADE_SQL = r"""
SELECT CASE WHEN start_year > 0 THEN start_year - start_year % 10 END AS decade, g AS genre, count(*) AS movies
FROM (SELECT start_year, unnest(list_distinct(genres)) AS g FROM movie_store)
WHERE g IS NOT NULL GROUP BY ALL
"""


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies having both labels of each genre pair."""
    return lists.pair_counts(_store(spark, tables_dir), "genres", "genre_a", "genre_b")


# Reference SQL for genre pairs.
GENRE_COOCCURRENCE_SQL = r"""
WITH g AS (SELECT id, unnest(list_distinct(genres)) AS genre FROM movie_store)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre
WHERE a.genre IS NOT NULL AND b.genre IS NOT NULL GROUP BY ALL
"""


def co_star_pairs(spark: SparkSession, tables_dir: str, min_movies: int = 3) -> DataFrame:
    """Actor pairs that appear together in at least ``min_movies`` stored movies."""
    counts = lists.pair_counts(_store(spark, tables_dir), "actors", "actor_a", "actor_b")
    return counts.where(F.col("movies") >= min_movies)


# Reference SQL for actor pairs sharing three or more movies.
CO_STAR_PAIRS_SQL = r"""
WITH g AS (SELECT id, unnest(list_distinct(actors)) AS actor FROM movie_store)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS movies
FROM g a JOIN g b ON a.id = b.id AND a.actor < b.actor
WHERE a.actor IS NOT NULL AND b.actor IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""


def cast_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per (director count, cast size), null lists counting 0."""
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("int")
    return _store(spark, tables_dir).groupBy(
        size("directors").alias("n_directors"), size("actors").alias("n_actors")).agg(
        F.count(F.lit(1)).alias("movies"))


# Reference SQL for the list-size distribution.
CAST_SIZE_DISTRIBUTION_SQL = r"""
SELECT COALESCE(len(directors), 0)::INTEGER AS n_directors, COALESCE(len(actors), 0)::INTEGER AS n_actors,
       count(*) AS movies
FROM movie_store GROUP BY ALL
"""


def director_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director name: movies, first and last known year and the genres worked in.

    Counts and genre sets are two partial aggregations on the director name,
    joined co-partitioned; the genre set per name is bounded by the vocabulary.
    """
    store = _store(spark, tables_dir)
    credits = store.select(F.explode(lists.distinct_elements(F.col("directors"))).alias("director"),
                           "start_year", "genres")
    known = F.when(F.col("start_year") > 0, F.col("start_year"))
    stats = credits.groupBy("director").agg(
        F.count(F.lit(1)).alias("movies"), F.min(known).alias("first_year"),
        F.max(known).alias("last_year"))
    genres = (credits.select("director", F.explode("genres").alias("genre"))
              .where(F.col("genre").isNotNull())
              .groupBy("director").agg(F.sort_array(F.collect_set("genre")).alias("genres")))
    return stats.join(genres, "director", "left").select(
        "director", "movies", "first_year", "last_year",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))


# Reference SQL for director summaries.
DIRECTOR_FILMOGRAPHY_SQL = r"""
WITH d AS (SELECT id, start_year, genres, unnest(list_distinct(directors)) AS director FROM movie_store),
s AS (SELECT director, count(*) AS movies,
             min(start_year) FILTER (WHERE start_year > 0) AS first_year,
             max(start_year) FILTER (WHERE start_year > 0) AS last_year
      FROM d GROUP BY director),
g AS (SELECT director, list(DISTINCT genre ORDER BY genre) AS genres
      FROM (SELECT director, unnest(genres) AS genre FROM d) WHERE genre IS NOT NULL GROUP BY director)
SELECT s.director, s.movies, s.first_year, s.last_year, COALESCE(g.genres, []::VARCHAR[]) AS genres
FROM s LEFT JOIN g USING (director) WHERE s.director IS NOT NULL
"""


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (role, name) in the stored director and actor lists."""
    return lists.people(_store(spark, tables_dir)).select("role", "person_name").distinct()


# Reference SQL for distinct people per role.
DISTINCT_PEOPLE_SQL = r"""
SELECT DISTINCT role, person_name FROM (
  SELECT 'director' AS role, unnest(directors) AS person_name FROM movie_store
  UNION ALL SELECT 'actor' AS role, unnest(actors) AS person_name FROM movie_store)
WHERE person_name IS NOT NULL
"""


def new_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (role, name) pairs with no stored name vector for that role."""
    people = lists.people(_store(spark, tables_dir)).select("role", "person_name").distinct()
    stored = read_table(spark, tables_dir, "person_vectors").select(
        F.col("person_type").alias("role"), "person_name")
    return people.join(stored, ["role", "person_name"], "left_anti")


# Reference SQL for names still needing a vector.
NEW_PEOPLE_SQL = r"""
SELECT DISTINCT role, person_name FROM (
  SELECT 'director' AS role, unnest(directors) AS person_name FROM movie_store
  UNION ALL SELECT 'actor' AS role, unnest(actors) AS person_name FROM movie_store) p
WHERE person_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM person_vectors v WHERE v.person_type = p.role AND v.person_name = p.person_name)
"""


def top_people_by_credits(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per role, the ``k`` names in the most stored movies."""
    counts = lists.people(_store(spark, tables_dir)).groupBy("role", "person_name").agg(
        F.count(F.lit(1)).alias("movies"))
    top = lists.ranked_top(counts, k, [F.desc("movies"), F.asc("person_name")], partition=["role"])
    return top.select("role", "rank", "person_name", "movies")


# Reference SQL for the most credited people per role.
TOP_PEOPLE_BY_CREDITS_SQL = r"""
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY movies DESC, person_name))::INTEGER AS rank,
       person_name, movies
FROM (SELECT role, person_name, count(*) AS movies FROM (
        SELECT 'director' AS role, unnest(list_distinct(directors)) AS person_name FROM movie_store
        UNION ALL SELECT 'actor' AS role, unnest(list_distinct(actors)) AS person_name FROM movie_store)
      WHERE person_name IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20
"""


class EmptyStoreError(RuntimeError):
    """Raised when a report is asked of a store with no rows."""


def store_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movie count, movies with vectors and the first five tconsts; fails on an empty store."""
    store = _store(spark, tables_dir)
    if store.isEmpty():
        raise EmptyStoreError("the movie store is empty")
    sample = store.select("tconst", "id").orderBy("tconst", "id").limit(5).agg(
        F.sort_array(F.collect_list(F.struct("tconst", "id"))).alias("s")).select(
        F.col("s.tconst").alias("sample"))
    counts = store.agg(F.count(F.lit(1)).alias("total_movies"),
                       F.count("embedding").alias("with_embedding"))
    return counts.withColumn("sample", sample.scalar())


# Reference SQL for the load report.
STORE_LOAD_REPORT_SQL = r"""
SELECT count(*) AS total_movies, count(embedding) AS with_embedding,
       (SELECT list(tconst ORDER BY tconst, id) FROM (SELECT tconst, id FROM movie_store ORDER BY tconst, id LIMIT 5)) AS sample
FROM movie_store
"""


def request_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per calendar day and kind, with how many carried an out-of-range limit."""
    req = read_table(spark, tables_dir, "rec_requests")
    bad = F.col("k").isNotNull() & ((F.col("k") < 1) | (F.col("k") > 50))
    return req.groupBy(F.to_date("requested_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(bad, 1)).alias("bad_limit"))


# Reference SQL for daily request counts.
REQUEST_COUNTS_BY_DAY_SQL = r"""
SELECT CAST(requested_at AS DATE) AS day, kind, count(*) AS requests,
       count(*) FILTER (WHERE k IS NOT NULL AND (k < 1 OR k > 50)) AS bad_limit
FROM rec_requests GROUP BY ALL
"""


def top_requested_movies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` seeds most used by similar and details requests, with their stored title."""
    req = read_table(spark, tables_dir, "rec_requests").where(
        F.col("kind").isin("similar", "details") & F.col("seed_tconst").isNotNull())
    counts = req.groupBy("seed_tconst").agg(F.count(F.lit(1)).alias("requests"))
    top = lists.ranked_top(counts, k, [F.desc("requests"), F.asc("seed_tconst")])
    # The top list is at most k rows, so it is broadcast to filter the store before aggregating.
    store = _store(spark, tables_dir).join(
        F.broadcast(top.select(F.col("seed_tconst").alias("tconst"))), "tconst", "left_semi")
    titles = store.groupBy(F.col("tconst").alias("seed_tconst")).agg(
        F.min_by("primary_title", "id").alias("title"))
    return top.join(F.broadcast(titles), "seed_tconst", "left").select(
        "rank", "seed_tconst", "requests", "title")


# Reference SQL for the most requested seeds.
TOP_REQUESTED_MOVIES_SQL = r"""
WITH c AS (SELECT seed_tconst, count(*) AS requests FROM rec_requests
           WHERE kind IN ('similar', 'details') AND seed_tconst IS NOT NULL GROUP BY seed_tconst),
t AS (SELECT (row_number() OVER (ORDER BY requests DESC, seed_tconst))::INTEGER AS rank, seed_tconst, requests
      FROM c QUALIFY rank <= 20)
SELECT t.rank, t.seed_tconst, t.requests, (SELECT primary_title FROM movie_store m WHERE m.tconst = t.seed_tconst ORDER BY id LIMIT 1) AS title
FROM t
"""


def _canonical_vector(v):
    return F.transform(v, lambda x: F.when(F.isnan(x), F.lit(float("nan")).cast("float"))
                       .when(x == 0, F.lit(0.0).cast("float")).otherwise(x))


def duplicate_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of two or more stored rows holding an identical vector (NaN equals NaN, 0 equals -0)."""
    store = _store(spark, tables_dir).where(F.col("embedding").isNotNull())
    groups = store.groupBy(_canonical_vector(F.col("embedding")).alias("v")).agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("tconst")).alias("tconsts"),
        F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("n") >= 2).select(
        "ids", "tconsts", F.size("v").cast("int").alias("width"), vec.is_zero(F.col("v")).alias("is_zero"))


# Reference SQL for identical-vector groups.
DUPLICATE_VECTOR_GROUPS_SQL = r"""
SELECT list(id ORDER BY id) AS ids, list(DISTINCT tconst ORDER BY tconst) AS tconsts, len(v)::INTEGER AS width,
       list_bool_and(list_transform(v, lambda x: x = 0)) AS is_zero
FROM (SELECT id, tconst, list_transform(embedding, lambda x: CASE WHEN isnan(x) THEN 'NaN'::FLOAT
                                                          WHEN x = 0 THEN 0::FLOAT ELSE x END) AS v
      FROM movie_store WHERE embedding IS NOT NULL)
GROUP BY v HAVING count(*) >= 2
"""


def export_vector_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors as bracketed text lists that read back to the identical floats."""
    return _store(spark, tables_dir).select("id", "tconst",
                                            vec.to_vector_text(F.col("embedding")).alias("embedding_text"))


def _layout_width(spark: SparkSession, tables_dir: str) -> int:
    from reelhouse.sources.spec import load_spec
    return load_spec(read_table(spark, tables_dir, "feature_spec")).total_dim


def fit_vector_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors padded with zeros or truncated to the spec's total width."""
    n = _layout_width(spark, tables_dir)
    store = _store(spark, tables_dir)
    return store.select("id", vec.fit_width(F.col("embedding"), n).alias("embedding"),
                        F.size("embedding").cast("int").alias("original_width"))


# Reference SQL for width fitting.
FIT_VECTOR_WIDTH_SQL = r"""
WITH n AS (SELECT CAST(json_extract(data, '$.total_dim') AS INTEGER) AS n FROM feature_spec
           WHERE metadata_type = 'layout' ORDER BY updated_at DESC LIMIT 1)
SELECT id,
       CASE WHEN embedding IS NULL THEN NULL
            WHEN len(embedding) >= (SELECT n FROM n) THEN embedding[1:(SELECT n FROM n)]
            ELSE list_concat(embedding, list_transform(range((SELECT n FROM n) - len(embedding)), lambda x: 0::FLOAT))
       END AS embedding,
       len(embedding)::INTEGER AS original_width
FROM movie_store
"""


def vector_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors counted by leading 0/1 run length and width, to audit the block layout."""
    store = _store(spark, tables_dir).where(F.col("embedding").isNotNull())
    counted = store.groupBy(vec.binary_prefix_length(F.col("embedding")).alias("leading_binary"),
                            F.size("embedding").cast("int").alias("width")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("leading_binary", "width", (F.col("width") - F.col("leading_binary")).alias("rest"), "rows")


# Reference SQL for the layout profile.
VECTOR_LAYOUT_PROFILE_SQL = r"""
SELECT leading_binary, width, width - leading_binary AS rest, count(*) AS rows
FROM (SELECT COALESCE(list_position(list_transform(embedding, lambda x: x = 0 OR x = 1), false) - 1,
                      len(embedding))::INTEGER AS leading_binary, len(embedding)::INTEGER AS width
      FROM movie_store WHERE embedding IS NOT NULL) GROUP BY ALL
"""


def store_constraint_audit(spark: SparkSession, tables_dir: str, width: int = 73,
                           person_width: int = 16) -> DataFrame:
    """Violations per rule a database would enforce on the stored tables, zero included."""
    store = _store(spark, tables_dir)
    pv = read_table(spark, tables_dir, "person_vectors")
    dump = read_table(spark, tables_dir, "vector_dump")
    emb = F.col("embedding")
    store_rules = store.agg(
        F.count_if(F.length("tconst") > 20).alias("tconst_too_long"),
        F.count_if(F.col("primary_title").isNull()).alias("null_title"),
        F.count_if(emb.isNull()).alias("null_embedding"),
        F.count_if(emb.isNotNull() & (F.size(emb) != width)).alias("wrong_width"),
        F.count_if(F.coalesce(vec.is_zero(emb), F.lit(False))).alias("zero_vector"),
        F.count_if(F.coalesce(vec.has_nan(emb), F.lit(False))).alias("nan_vector"))
    dup_tconst = store.groupBy("tconst").count().agg(
        F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("duplicate_tconst"))
    person_rules = pv.agg(
        F.count_if(F.length("person_name") > 255).alias("person_name_too_long"),
        F.count_if(~F.coalesce(F.col("person_type").isin("director", "actor"), F.lit(False)))
        .alias("bad_person_type"),
        F.count_if(F.coalesce(F.size("embedding"), F.lit(-1)) != person_width).alias("person_wrong_width"))
    dup_person = pv.groupBy("person_name", "person_type").count().agg(
        F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("duplicate_person_key"))
    orphans = dump.select("tconst").distinct().join(store.select("tconst"), "tconst", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_vector"))

    def unpivot(one_row: DataFrame) -> DataFrame:
        return one_row.unpivot([], one_row.columns, "rule", "violations")

    parts = [unpivot(p.select([F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in p.columns]))
             for p in (dup_tconst, store_rules, dup_person, person_rules, orphans)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL for the constraint audit.
STORE_CONSTRAINT_AUDIT_SQL = r"""
SELECT 'duplicate_tconst' AS rule, COALESCE((SELECT sum(c) FROM (SELECT count(*) AS c FROM movie_store GROUP BY tconst) WHERE c > 1), 0)::BIGINT AS violations
UNION ALL SELECT 'tconst_too_long', count(*) FILTER (WHERE length(tconst) > 20) FROM movie_store
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE primary_title IS NULL) FROM movie_store
UNION ALL SELECT 'null_embedding', count(*) FILTER (WHERE embedding IS NULL) FROM movie_store
UNION ALL SELECT 'wrong_width', count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 73) FROM movie_store
UNION ALL SELECT 'zero_vector', count(*) FILTER (WHERE list_bool_and(list_transform(embedding, lambda x: x = 0))) FROM movie_store
UNION ALL SELECT 'nan_vector', count(*) FILTER (WHERE list_bool_or(list_transform(embedding, lambda x: isnan(x)))) FROM movie_store
UNION ALL SELECT 'duplicate_person_key', COALESCE((SELECT sum(c) FROM (SELECT count(*) AS c FROM person_vectors GROUP BY person_name, person_type) WHERE c > 1), 0)::BIGINT
UNION ALL SELECT 'person_name_too_long', count(*) FILTER (WHERE length(person_name) > 255) FROM person_vectors
UNION ALL SELECT 'bad_person_type', count(*) FILTER (WHERE person_type IS NULL OR person_type NOT IN ('director', 'actor')) FROM person_vectors
UNION ALL SELECT 'person_wrong_width', count(*) FILTER (WHERE embedding IS NULL OR len(embedding) <> 16) FROM person_vectors
UNION ALL SELECT 'orphan_vector', count(DISTINCT tconst) FROM vector_dump WHERE tconst NOT IN (SELECT tconst FROM movie_store)
"""
