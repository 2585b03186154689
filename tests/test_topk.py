"""Cosine top-k: exact in single precision's rounding error, and bounded however many items tie."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse.operators import topk


def test_best_pairs_equal_exhaustive_scores():
    rng = np.random.default_rng(3)
    items = rng.normal(size=(3000, 9)).astype(np.float32)
    items[1000:2000] = items[:1000] * (1 + 1e-6)  # closer to each other than single precision tells
    queries = np.concatenate([items[::40], rng.normal(size=(600, 9)).astype(np.float32)])
    limits = rng.integers(1, 9, len(queries))
    hidden = np.stack([np.arange(len(queries)), np.arange(len(queries)) + limits % 3], axis=1)
    query, item, score = topk.best_pairs(queries, limits, hidden, items)
    exact = queries.astype(float) @ items.astype(float).T
    exact /= np.linalg.norm(queries.astype(float), axis=1)[:, None] * np.linalg.norm(items.astype(float), axis=1)
    for q, (first, end) in enumerate(hidden):
        exact[q, first:end] = -9
        best = np.lexsort((np.arange(len(items)), -exact[q].round(topk.SCORE_DECIMALS)))[:limits[q]]
        assert item[query == q].tolist() == best.tolist()
        assert np.allclose(score[query == q], exact[q, best], atol=1e-14)


def test_equal_vectors_do_not_multiply_candidates(spark):
    items = spark.range(500).select("id", F.format_string("tt%03d", "id").alias("tconst"), F.lit(0).alias("cell"),
                                    F.expr("array(1f, 2f)").alias("vec"), F.lit(0).cast("long").alias("item"))
    queries = items.limit(20).select(F.col("id").alias("qid"), "cell", F.col("vec").alias("qvec"), F.lit(3).alias("k"),
                                     F.col("tconst").alias("exclude"))
    assert topk._grid_candidates(queries, items, 20, 500).count() == 20 * 3
    found = topk.blocked_cosine_topk(queries, items.drop("item"), single_cell=True, broadcast_limit=0)
    assert [r.tconst for r in found.where("qid = 1").orderBy("rank").collect()] == ["tt000", "tt002", "tt003"]


def test_a_vector_has_cosine_one_with_itself():
    vectors = np.random.default_rng(5).normal(size=(200, 73)).astype(np.float32)
    query, item, score = topk.best_pairs(vectors, np.ones(200, np.int64), np.zeros((200, 2), np.int64), vectors)
    assert (query == item).all() and (score == 1).all()


def test_no_queries_find_nothing(spark):
    items = spark.range(3).selectExpr("id", "'tt' AS tconst", "0 AS cell", "array(1f, 2f) AS vec")
    none = items.where("id > 5").selectExpr("id AS qid", "cell", "vec AS qvec", "3 AS k", "tconst AS exclude")
    for limit in (0, 1000):
        assert topk.blocked_cosine_topk(none, items, single_cell=True, broadcast_limit=limit).count() == 0


def test_exact_search_hands_on_no_more_than_the_best(spark):
    rng = np.random.default_rng(8)
    rows = [(i, f"tt{i:05d}", 0, i, v.tolist()) for i, v in enumerate(rng.normal(size=(4000, 6)))]
    items = spark.createDataFrame(rows, "id long, tconst string, cell int, item long, vec array<double>").repartition(5)
    queries = items.where("id % 10 = 0").selectExpr("id AS qid", "cell", "vec AS qvec", "1 + CAST(id % 7 AS int) AS k", "tconst AS exclude")
    wanted = queries.agg(F.sum("k")).first()[0]
    assert topk._streamed_candidates(queries, items, 400, None, None).count() == wanted  # however many tasks and blocks there are
    found = {limit: sorted(map(tuple, topk.blocked_cosine_topk(
        queries, items.drop("item"), single_cell=True, broadcast_limit=1000 * (limit is None), max_block_items=limit).collect()))
        for limit in (None, 1500, 10_000)}
    assert found[None] == found[1500] == found[10_000] and len(found[None]) == wanted
