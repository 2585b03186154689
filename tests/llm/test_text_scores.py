import os

from pyspark.sql import functions as F

from reelhouse.llm import quality, toxicity


def test_grammar_weighs_context():
    # Insulting sentences made up for the test.
    score = toxicity.ClauseScorer({}).clause
    assert score("you are an idiot") > score("an idiot") > score("he said she was an idiot")
    assert score("you are not an idiot") < score("an idiot")
    assert score("i will kill you") > 0 == score("kill the process")


def test_held_out_documents_are_scored_well(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scored = toxicity.score_documents(spark, tables)
    held = scored.where("held_out").join(spark.read.parquet(tables + "/labels.parquet"), "doc_id")
    wrong, rows = held.agg(F.sum(F.abs(F.col("predicted") - F.col("toxic"))), F.count("*")).first()
    assert wrong <= 0.02 * rows


def test_odd_rows_and_missing_labels(spark, texts):
    rows = [(1, None), (2, ""), (3, "fine words. " * 9000), (3, "you idiot"), (None, "you worthless moron")]
    documents = texts(rows).withColumn("most", F.lit("clash"))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    out = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    assert out.columns == [*documents.columns, "toxicity"]
    assert [r.toxicity >= 0.5 for r in out.orderBy(F.length("text")).collect()] == [False, False, True, True, False]
    assert toxicity.score_toxicity(documents.limit(0), toxicity.ToxicityModel({}, (0.0, 0.0, 0.0))).count() == 0


def test_quality_finds_junk_without_labels(spark, data_root, texts):
    tables = os.path.join(data_root, "sf0.1")
    found = quality.score_documents(spark, tables).join(spark.read.parquet(tables + "/labels.parquet"), "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93
    assert quality.score_quality(texts([(1, None), (1, None), (2, "")])).count() == 3
    assert quality.score_quality(texts([])).count() == 0
