"""Rows that repeat, lack an id or carry columns of their own pass through the pipeline's stages unharmed."""

import corpus_pipeline
from pyspark.sql import functions as F

from reelhouse.llm.contamination import without_leaks


def _documents(spark, words):
    item = words(30, 900)
    rows = [(i, words(80, i), 10 + i, 0.5) for i in range(20)]
    rows += [rows[3], rows[3]]  # delivered three times
    rows += [(None, words(80, 50), 1, 0.5), (7, words(80, 51), 2, 0.5)]  # no id; an id used twice
    rows += [(None, words(40, 60) + " " + item + " " + words(40, 61), 3, 0.5)]  # a leak without an id
    rows += [(30, "", 4, 0.5), (31, None, 5, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long, toxicity double").withColumn(
        "n_chars", F.length("text").cast("long"))
    return docs, spark.createDataFrame([(1, item)], "item_id long, text string")


def test_one_of_several_equal_rows_survives_with_its_text(spark, words):
    docs, _ = _documents(spark, words)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, None)
    assert kept.columns == docs.columns
    out = corpus_pipeline.remove_repeated_text(spark, kept, None)
    assert out.columns == docs.columns
    want = {tuple(r) for r in docs.collect()}
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.where("text is not null").distinct().collect() + [
        r for r in out.collect() if r["doc_id"] == 31]))
    assert len(want) == out.count()


def test_a_leak_without_an_id_goes_and_other_columns_stay(spark, words):
    docs, benchmark = _documents(spark, words)
    out = without_leaks(docs, benchmark)
    assert out.columns == docs.columns and out.count() == docs.count() - 1
    assert out.where("row_id = 3").count() == 0
