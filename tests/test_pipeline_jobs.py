"""Jobs without reference SQL, checked by their laws on the smallest tables."""

import numpy as np
from pyspark.sql import functions as F
from reelhouse.plans import  search
from reelhouse.sources.tables import read_table


def _key(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_answer_requests_equals_single_jobs(spark, sf0001):
    answers = search.answer_requests(spark, sf0001)
    key = ["request_id", "rank", "id"]
    ranked = search.recommend_batch(spark, sf0001).unionByName(search.recommend_by_text(spark, sf0001))
    got = answers.where(F.col("kind").isin("similar", "filter", "text")).select(
        *key, F.round("similarity", 9).alias("s"))
    assert _key(got, *got.columns) == _key(ranked.select(*key, F.round("similarity", 9).alias("s")), *key, "s")
    searched = answers.where("kind = 'search'").select(*key)
    assert _key(searched, *key) == _key(search.search_titles(spark, sf0001), *key)
    assert answers.where("kind = 'details'").count() == search.movie_details(spark, sf0001).count()


def test_text_queries_fill_only_the_text_block(spark, sf0001):
    from reelhouse.plans.search import _spec, text_queries
    spec = _spec(spark, sf0001)
    req = read_table(spark, sf0001, "rec_requests")
    rows = text_queries(req, spec).collect()
    prefix = spec.total_dim - spec.text_dim
    assert rows and all(len(r["qvec"]) == spec.total_dim for r in rows)
    assert all(not any(r["qvec"][:prefix]) for r in rows)
    hits = search.recommend_by_text(spark, sf0001)
    blank = req.where("kind = 'text' AND trim(coalesce(query, '')) = ''").select("request_id")
    assert hits.join(blank, "request_id", "left_semi").count() == 0
