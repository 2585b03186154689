"""A small hand-worked catalog: build rules, feature blocks, statistics and search on known rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelhouse.operators import catalog as cat
from reelhouse.operators.topk import blocked_cosine_topk
from reelhouse.plans.store_stats import genre_counts

N = "\\N"


@pytest.fixture(scope="module")
def dumps(spark):
    basics = spark.createDataFrame([
        ("tt01", "movie", "Night Train", "1990", "Action,Drama"),
        ("tt02", "movie", "night shift", "2000", "Drama"),
        ("tt03", "movie", "100% Day", N, "Comedy"),
        ("tt04", "short", "Clip", "2001", "Drama"),
        ("tt05", "movie", "No Genre", "1995", N),
        ("tt06", "movie", "Nobody", "1999", "Drama"),
        ("tt01", "movie", "Night Train", "1990", "Action,Drama"),  # an exact copy
    ], "tconst string, titleType string, primaryTitle string, startYear string, genres string")
    crew = spark.createDataFrame([
        ("tt01", "nm2, nm1"), ("tt02", "nm1,nm9"), ("tt03", N), ("tt04", "nm1"), ("tt05", "nm1"),
        ("tt06", "nm9"),
    ], "tconst string, directors string")
    principals = spark.createDataFrame([
        ("tt01", 1, "nm3", "actor"), ("tt01", 2, "nm1", "writer"), ("tt01", 3, "nm9", "actor"),
        ("tt01", 4, "nm4", "actress"), ("tt01", 5, "nm3", "actor"), ("tt01", 6, "nm5", "actor"),
        ("tt01", 7, "nm6", "actor"), ("tt03", 1, "nm4", "actress"),
        ("tt01", 4, "nm4", "actress"),  # an exact copy
    ], "tconst string, ordering int, nconst string, category string")
    names = spark.createDataFrame([
        ("nm1", "Ada"), ("nm2", "Bo"), ("nm3", "Cy"), ("nm4", "Di"), ("nm5", "Ed"), ("nm6", "Flo"),
    ], "nconst string, primaryName string")
    return basics, crew, principals, names


@pytest.fixture(scope="module")
def catalog(dumps):
    return cat.build_catalog(*dumps)


def test_catalog_rows(catalog):
    rows = {r["tconst"]: r for r in catalog.collect()}
    assert set(rows) == {"tt01", "tt02", "tt03"}
    assert rows["tt01"]["directors"] == ["Bo", "Ada"]
    assert rows["tt01"]["actors"] == ["Cy", "Di", "Cy", "Ed"]
    assert rows["tt02"]["directors"] == ["Ada"] and rows["tt02"]["actors"] == []
    assert rows["tt03"]["directors"] == [] and rows["tt03"]["actors"] == ["Di"]
    assert rows["tt03"]["startYear"] == 0 and rows["tt01"]["genres"] == ["Action", "Drama"]


def test_popular_genres_counts(spark, catalog):
    store = catalog.withColumnRenamed("startYear", "start_year")
    counts = {r["genre"]: r["count"] for r in genre_counts(store).collect()}
    assert counts == {"Drama": 2, "Action": 1, "Comedy": 1}


def _store_with_vectors(spark):
    rows = [(1, "tt01", "Night Train", 1990, [1.0, 0.0, 1.0, 0.995]),
            (2, "tt02", "night shift", 2000, [0.0, 0.0, 1.0, 1.0]),
            (3, "tt03", "100% Day", 0, [0.0, 1.0, 0.0, 0.0])]
    return spark.createDataFrame(rows, "id long, tconst string, primary_title string, start_year long, "
                                       "embedding array<float>")


@pytest.mark.parametrize("limit", [0, 1000])
def test_similar_from_tt01(spark, limit):
    store = _store_with_vectors(spark)
    items = store.select("id", "tconst", F.lit(0).alias("cell"), F.col("embedding").alias("vec"))
    queries = store.where("tconst = 'tt01'").select(
        F.lit(7).cast("long").alias("qid"), F.lit(0).alias("cell"), F.col("embedding").alias("qvec"),
        F.lit(10).alias("k"), F.col("tconst").alias("exclude"))
    got = [(r["tconst"], round(r["similarity"], 6)) for r in
           blocked_cosine_topk(queries, items, single_cell=True, broadcast_limit=limit).orderBy("rank").collect()]
    assert got == [("tt02", 0.815813), ("tt03", 0.0)]


def test_attribute_query_action(spark):
    store = _store_with_vectors(spark)
    items = store.select("id", "tconst", F.lit(0).alias("cell"), F.col("embedding").alias("vec"))
    q = spark.createDataFrame([(1, 0, [1.0, 0.0, 0.0, 0.0], 10, None)],
                              "qid long, cell int, qvec array<float>, k int, exclude string")
    got = [(r["tconst"], round(r["similarity"], 6)) for r in
           blocked_cosine_topk(q, items, single_cell=True).orderBy("rank").collect()]
    assert got == [("tt01", 0.578313), ("tt02", 0.0), ("tt03", 0.0)]
    zero = spark.createDataFrame([(2, 0, [0.0, 0.0, 0.0, 0.0], 10, None)], q.schema)
    assert blocked_cosine_topk(zero, items, single_cell=True).count() == 0
