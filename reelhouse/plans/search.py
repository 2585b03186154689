"""Answering requests: similar-movie, attribute and text recommendations, title search and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import features as feat
from reelhouse.functions.encoders import default_encoder
from reelhouse.operators import requests as rq
from reelhouse.operators.title_search import index_titles, title_search
from reelhouse.operators.topk import blocked_cosine_topk
from reelhouse.plans.features import query_vectors
from reelhouse.plans.reencoding import recommend_by_titles
from reelhouse.sources import spec as spec_io
from reelhouse.sources import workspace
from reelhouse.sources.tables import read_table

# Width of the stored item vectors (24 genre flags, year, three blocks of 16).
STORED_WIDTH = 73
RESULT_PAYLOAD = ("primary_title", "start_year", "genres", "directors", "actors")
RESULT_COLUMNS = ("request_id", "rank", "id", "tconst", "title", "year", "genres", "directors",
                  "actors", "similarity")


def searchable_items(store: DataFrame, width: int = STORED_WIDTH,
                     payload: tuple[str, ...] = RESULT_PAYLOAD) -> DataFrame:
    """Stored rows that can be ranked: a non-null vector of the stored width."""
    return store.where(F.col("embedding").isNotNull() & (F.size("embedding") == width)).select(
        "id", "tconst", F.lit(0).alias("cell"), F.col("embedding").alias("vec"), *payload)


def seed_vectors(store: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per seed tconst, the vector of its smallest-id stored row (possibly null)."""
    wanted = store.join(seeds.select(F.col("seed_tconst").alias("tconst")).distinct(),
                        "tconst", "left_semi")
    return wanted.groupBy(F.col("tconst").alias("seed_tconst")).agg(
        F.min_by("embedding", "id").alias("qvec"))


def similar_queries(requests: DataFrame, store: DataFrame, width: int = STORED_WIDTH) -> DataFrame:
    """Similar-movie requests as query vectors: the seed's stored vector, the seed excluded."""
    reqs = rq.of_kind(requests, "similar").select(
        F.col("request_id").alias("qid"), "seed_tconst", rq.effective_limit(F.col("k")).alias("k")).where(
        F.col("k").isNotNull() & F.col("seed_tconst").isNotNull())
    seeds = seed_vectors(store, reqs)
    return reqs.join(seeds, "seed_tconst", "inner").where(
        F.col("qvec").isNotNull() & (F.size("qvec") == width)).select(
        "qid", F.lit(0).alias("cell"), "qvec", "k", F.col("seed_tconst").alias("exclude"))


def attribute_queries(requests: DataFrame, spec: spec_io.FeatureSpec,
                      person_vectors: DataFrame) -> DataFrame:
    """Attribute requests as query vectors under the stored spec."""
    reqs = rq.of_kind(requests, "filter").withColumn("k", rq.effective_limit(F.col("k"))).where(
        F.col("k").isNotNull())
    vectors = query_vectors(reqs, spec, person_vectors)
    return reqs.select("request_id", "k").join(vectors, "request_id").select(
        F.col("request_id").alias("qid"), F.lit(0).alias("cell"), F.col("embedding").alias("qvec"), "k",
        F.lit(None).cast("string").alias("exclude"))


def text_queries(requests: DataFrame, spec: spec_io.FeatureSpec, encoder=None) -> DataFrame:
    """Free-text requests as query vectors: only the text block is filled; blank text gives zeros."""
    encoder = encoder or default_encoder(spec.text_dim)
    reqs = rq.of_kind(requests, "text").withColumn("k", rq.effective_limit(F.col("k"))).where(
        F.col("k").isNotNull())
    text = F.when(F.trim(F.coalesce("query", F.lit(""))) == "", feat.zeros(spec.text_dim)).otherwise(
        encoder.encode(F.trim("query")))
    prefix = spec.genre_width + 1 + spec.director_dim + spec.actor_dim
    return reqs.select(F.col("request_id").alias("qid"), F.lit(0).alias("cell"),
                       feat.assemble(feat.zeros(prefix), text).alias("qvec"), "k",
                       F.lit(None).cast("string").alias("exclude"))


def ranked_results(queries: DataFrame, store: DataFrame, width: int) -> DataFrame:
    """Rank stored items for a query set; the query set is written once and read back."""
    queries = workspace.materialize(queries, "query_vectors")
    hits = blocked_cosine_topk(queries, searchable_items(store, width), RESULT_PAYLOAD,
                               single_cell=True)
    return rq.result_rows(hits.withColumnRenamed("qid", "request_id")).select(*RESULT_COLUMNS)


def recommend_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each similar-movie request, the stored movies closest in cosine to the seed's vector."""
    store = read_table(spark, tables_dir, "movie_store")
    queries = similar_queries(read_table(spark, tables_dir, "rec_requests"), store)
    return ranked_results(queries, store, STORED_WIDTH)


_SCORED_PART = r"""
items AS (SELECT * FROM movie_store WHERE embedding IS NOT NULL AND len(embedding) = 73
          AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0),
scored AS (
  SELECT qs.request_id, qs.k, i.id, i.tconst, i.primary_title, i.start_year, i.genres, i.directors, i.actors,
         list_dot_product(qs.q::DOUBLE[], i.embedding::DOUBLE[])
           / (sqrt(list_dot_product(qs.q::DOUBLE[], qs.q::DOUBLE[])) * sqrt(list_dot_product(i.embedding::DOUBLE[], i.embedding::DOUBLE[]))) AS similarity
  FROM qs JOIN items i ON qs.seed_tconst IS NULL OR i.tconst <> qs.seed_tconst
  WHERE list_dot_product(qs.q::DOUBLE[], qs.q::DOUBLE[]) > 0)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 12) DESC, tconst, id))::INTEGER AS rank,
       id, tconst, primary_title AS title, start_year AS year, COALESCE(genres, []::VARCHAR[]) AS genres,
       COALESCE(directors, []::VARCHAR[]) AS directors, COALESCE(actors, []::VARCHAR[]) AS actors, similarity
FROM scored QUALIFY rank <= k
"""

_SIMILAR_QS_CTE = r"""
seed AS (SELECT tconst, arg_min_null(embedding, id) AS q FROM movie_store GROUP BY tconst),
sim_qs AS (SELECT r.request_id, r.seed_tconst, COALESCE(r.k, 10) AS k, s.q
           FROM rec_requests r JOIN seed s ON s.tconst = r.seed_tconst
           WHERE r.kind = 'similar' AND COALESCE(r.k, 10) BETWEEN 1 AND 50 AND s.q IS NOT NULL AND len(s.q) = 73)
"""

# Reference SQL for similar-movie recommendations (exhaustive scoring).
RECOMMEND_SIMILAR_SQL = "WITH " + _SIMILAR_QS_CTE + ", qs AS (SELECT * FROM sim_qs), " + _SCORED_PART


def _spec(spark, tables_dir):
    return spec_io.load_spec(read_table(spark, tables_dir, "feature_spec"))


def recommend_by_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each attribute request, all stored movies ranked by cosine to the request's vector."""
    spec = _spec(spark, tables_dir)
    store = read_table(spark, tables_dir, "movie_store")
    queries = attribute_queries(read_table(spark, tables_dir, "rec_requests"), spec,
                                read_table(spark, tables_dir, "person_vectors"))
    return ranked_results(queries, store, spec.total_dim)


def _attr_qs_sql() -> str:
    from reelhouse.plans.features import BUILD_QUERY_VECTORS_SQL
    body = BUILD_QUERY_VECTORS_SQL.strip()
    assert body.startswith("WITH ")
    head, select = body[len("WITH "):].rsplit("\nSELECT r.request_id,", 1)
    return (head + ",\nattr_vec AS (SELECT r.request_id," + select + "),\n"
            "attr_qs AS (SELECT r.request_id, NULL::VARCHAR AS seed_tconst, COALESCE(r.k, 10) AS k, v.embedding AS q\n"
            "            FROM rec_requests r JOIN attr_vec v USING (request_id)\n"
            "            WHERE COALESCE(r.k, 10) BETWEEN 1 AND 50)\n")


# Reference SQL for attribute recommendations (query vectors as in the query-vector job).
RECOMMEND_BY_ATTRIBUTES_SQL = "WITH " + _attr_qs_sql() + ", qs AS (SELECT * FROM attr_qs), " + _SCORED_PART

# Reference SQL for the batch of similar-movie and attribute requests.
RECOMMEND_BATCH_SQL = ("WITH " + _attr_qs_sql() + ", " + _SIMILAR_QS_CTE
                       + ", qs AS (SELECT * FROM attr_qs UNION ALL SELECT * FROM sim_qs), " + _SCORED_PART)


def recommend_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-movie and attribute requests answered together in one ranking pass."""
    spec = _spec(spark, tables_dir)
    store = read_table(spark, tables_dir, "movie_store")
    req = read_table(spark, tables_dir, "rec_requests")
    queries = similar_queries(req, store, spec.total_dim).unionByName(
        attribute_queries(req, spec, read_table(spark, tables_dir, "person_vectors")))
    return ranked_results(queries, store, spec.total_dim)


def recommend_by_text(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """For each free-text request, stored movies ranked by cosine to the encoded query text.

    The text blocks on both sides must come from the same encoder.  By default
    the store is encoded anew with the delivered text encoder; name the
    ``encoder`` that made the stored vectors to search those.
    """
    if encoder is None:
        return recommend_by_titles(spark, tables_dir)
    spec = _spec(spark, tables_dir)
    store = read_table(spark, tables_dir, "movie_store")
    queries = text_queries(read_table(spark, tables_dir, "rec_requests"), spec, encoder)
    return ranked_results(queries, store, spec.total_dim)


def movie_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored details (no vector) for every details request; unknown ids give nothing."""
    req = rq.of_kind(read_table(spark, tables_dir, "rec_requests"), "details").select(
        "request_id", F.col("seed_tconst").alias("tconst")).where(F.col("tconst").isNotNull())
    store = read_table(spark, tables_dir, "movie_store").select("id", "tconst", *RESULT_PAYLOAD)
    return rq.result_rows(req.join(store, "tconst", "inner")).select(
        "request_id", "id", "tconst", "title", "year", "genres", "directors", "actors")


# Reference SQL for details lookups.
MOVIE_DETAILS_SQL = r"""
SELECT r.request_id, m.id, m.tconst, m.primary_title AS title, m.start_year AS year,
       COALESCE(m.genres, []::VARCHAR[]) AS genres, COALESCE(m.directors, []::VARCHAR[]) AS directors,
       COALESCE(m.actors, []::VARCHAR[]) AS actors
FROM rec_requests r JOIN movie_store m ON m.tconst = r.seed_tconst WHERE r.kind = 'details'
"""


def build_title_index(spark: SparkSession, tables_dir: str) -> str:
    """Write the index that title searches read, and return its folder."""
    return index_titles(read_table(spark, tables_dir, "movie_store").select("id", "tconst", *RESULT_PAYLOAD))


def search_titles(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Every title-search request: case-insensitive pattern match, newest first, up to its limit.

    ``index_dir`` names a stored index of the same store; without one, it is built first.
    """
    req = rq.of_kind(read_table(spark, tables_dir, "rec_requests"), "search").where(
        F.col("query").isNotNull()).select(
        F.col("request_id").alias("qid"), F.col("query").alias("pattern"),
        rq.effective_limit(F.col("k")).alias("k")).where(F.col("k").isNotNull())
    hits = title_search(req, index_dir or build_title_index(spark, tables_dir), RESULT_PAYLOAD)
    return rq.result_rows(hits.withColumnRenamed("qid", "request_id")).select(
        "request_id", "rank", "id", "tconst", "title", "year", "genres", "directors", "actors")


# Reference SQL for title search.
SEARCH_TITLES_SQL = r"""
SELECT r.request_id,
       (row_number() OVER (PARTITION BY r.request_id ORDER BY m.start_year DESC NULLS FIRST, m.tconst, m.id))::INTEGER AS rank,
       m.id, m.tconst, m.primary_title AS title, m.start_year AS year,
       COALESCE(m.genres, []::VARCHAR[]) AS genres, COALESCE(m.directors, []::VARCHAR[]) AS directors,
       COALESCE(m.actors, []::VARCHAR[]) AS actors
FROM rec_requests r JOIN movie_store m
  ON lower(m.primary_title) LIKE '%' || lower(r.query) || '%' ESCAPE '\'
WHERE r.kind = 'search' AND r.query IS NOT NULL AND COALESCE(r.k, 10) BETWEEN 1 AND 50
QUALIFY rank <= COALESCE(r.k, 10)
"""


def precompute_similar_all(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every stored movie with a usable vector, its ``k`` most similar other movies.

    Written as a neighbour table keyed by movie id; returns the written table.
    """
    store = read_table(spark, tables_dir, "movie_store")
    items = searchable_items(store, STORED_WIDTH, ())
    queries = items.select(F.col("id").alias("qid"), "cell", F.col("vec").alias("qvec"),
                           F.lit(k).alias("k"), F.col("tconst").alias("exclude"))
    hits = blocked_cosine_topk(queries, items, single_cell=True).select(
        F.col("qid").alias("id"), "rank", F.col("id").alias("neighbor_id"),
        F.col("tconst").alias("neighbor_tconst"), "similarity")
    return workspace.write_and_reload(hits, workspace.run_dir(spark, "precompute_similar_all"))


# Reference SQL for all-pairs neighbours.
PRECOMPUTE_SIMILAR_ALL_SQL = r"""
WITH items AS (SELECT id, tconst, embedding::DOUBLE[] AS v FROM movie_store
               WHERE embedding IS NOT NULL AND len(embedding) = 73
               AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0),
scored AS (SELECT a.id, b.id AS neighbor_id, b.tconst AS neighbor_tconst,
                  list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS similarity
           FROM items a JOIN items b ON a.tconst <> b.tconst)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(similarity, 12) DESC, neighbor_tconst, neighbor_id))::INTEGER AS rank,
       neighbor_id, neighbor_tconst, similarity
FROM scored QUALIFY rank <= 10
"""


def similar_list_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each movie with a usable vector appears in other movies' lists of ten; 0 if nowhere."""
    listed = precompute_similar_all(spark, tables_dir).groupBy(F.col("neighbor_id").alias("id")).agg(
        F.count("*").alias("times_listed"))
    usable = read_table(spark, tables_dir, "movie_store").where(
        (F.size("embedding") == STORED_WIDTH) & F.exists("embedding", lambda x: x != 0.0)).select("id", "tconst")
    return usable.join(listed, "id", "left").fillna(0, ["times_listed"])


def vector_distance_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar requests answered over the imported dump vectors: nearest titles by cosine distance.

    The seed's vector and the candidates are the valid imported vectors
    (latest dump row per title, bracketed, the stored width); the seed itself
    is a candidate, at distance 0.  Returns request_id, rank, tconst and distance (1 - cosine).
    """
    from reelhouse.plans.store_updates import imported_vectors
    imported = workspace.materialize(
        imported_vectors(read_table(spark, tables_dir, "vector_dump")).where(F.col("status") == "ok")
        .select("tconst", "embedding"), "imported_vectors")
    reqs = rq.of_kind(read_table(spark, tables_dir, "rec_requests"), "similar").select(
        F.col("request_id").alias("qid"), "seed_tconst", rq.effective_limit(F.col("k")).alias("k")).where(
        F.col("k").isNotNull())
    queries = reqs.join(imported.select(F.col("tconst").alias("seed_tconst"), F.col("embedding").alias("qvec")),
                        "seed_tconst").select("qid", F.lit(0).alias("cell"), "qvec", "k",
                                              F.lit(None).cast("string").alias("exclude"))
    items = imported.select(F.xxhash64("tconst").alias("id"), "tconst", F.lit(0).alias("cell"),
                            F.col("embedding").alias("vec"))
    hits = blocked_cosine_topk(workspace.materialize(queries, "dump_queries"), items, single_cell=True)
    return hits.select(F.col("qid").alias("request_id"), "rank", "tconst",
                       (F.lit(1.0) - F.col("similarity")).alias("distance"))


def answer_requests(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Every request of the log answered in one batch, one row per returned movie.

    Attribute and similar-movie requests share one ranking pass; text
    requests, title searches and detail lookups are answered beside them.  Columns:
    request_id, kind, rank, id, tconst, title, year, genres, directors,
    actors, similarity (null for searches and lookups).
    """
    spec = _spec(spark, tables_dir)
    store = read_table(spark, tables_dir, "movie_store")
    req = read_table(spark, tables_dir, "rec_requests")
    queries = (similar_queries(req, store, spec.total_dim)
               .unionByName(attribute_queries(req, spec, read_table(spark, tables_dir, "person_vectors"))))
    ranked = ranked_results(queries, store, spec.total_dim).unionByName(recommend_by_text(spark, tables_dir, encoder))
    kinds = req.select("request_id", "kind")
    searched = search_titles(spark, tables_dir).withColumn("similarity", F.lit(None).cast("double"))
    details = movie_details(spark, tables_dir)
    from pyspark.sql import Window
    details = details.withColumn("rank", F.row_number().over(
        Window.partitionBy("request_id").orderBy("id")).cast("int")).withColumn(
        "similarity", F.lit(None).cast("double"))
    answers = ranked.unionByName(searched).unionByName(details.select(*RESULT_COLUMNS))
    return answers.join(kinds, "request_id").select(
        "request_id", "kind", *[c for c in RESULT_COLUMNS if c != "request_id"])


# Reference SQL for searching the imported dump vectors.
VECTOR_DISTANCE_TOPK_SQL = r"""
WITH imp AS (SELECT tconst, embedding FROM (""" + r"""
  SELECT tconst, CASE WHEN ok THEN list_transform(string_split(trim(t)[2:-2], ','), lambda x: CAST(trim(x) AS FLOAT)) END AS embedding
  FROM (SELECT tconst, t, COALESCE(regexp_matches(trim(t),
          '^\[\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*(,\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*)*\]$'), false) AS ok
        FROM (SELECT tconst, arg_max_null(embedding, seq) AS t FROM (SELECT DISTINCT ON (seq) * FROM vector_dump) GROUP BY tconst)))
  WHERE embedding IS NOT NULL AND len(embedding) = 73),
items AS (SELECT tconst, embedding::DOUBLE[] AS v FROM imp WHERE list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0),
qs AS (SELECT r.request_id, r.seed_tconst, COALESCE(r.k, 10) AS k, i.v AS q FROM rec_requests r JOIN items i ON i.tconst = r.seed_tconst
       WHERE r.kind = 'similar' AND COALESCE(r.k, 10) BETWEEN 1 AND 50),
scored AS (SELECT qs.request_id, qs.k, i.tconst,
                  list_dot_product(qs.q, i.v) / (sqrt(list_dot_product(qs.q, qs.q)) * sqrt(list_dot_product(i.v, i.v))) AS similarity
           FROM qs CROSS JOIN items i)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 12) DESC, tconst))::INTEGER AS rank,
       tconst, 1.0 - similarity AS distance
FROM scored QUALIFY rank <= k
"""
