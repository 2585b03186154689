import os

from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm.toxicity import clause_features


def test_every_stage_keeps_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "odd")
    documents = spark.read.parquet(tables + "/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*documents.columns, "token_ids", "n_tokens"]
    assert 0.6 * documents.count() < out.count() < documents.count()
    # Fifty toxic labels teach little; what the built-in English lexicon covers must go all the same.
    covered = clause_features(documents, {}).where("most > 0").join(
        spark.read.parquet(tables + "/labels.parquet").where("toxic = 1"), "doc_id")
    toxic = covered.where("lang = 'en'").select("doc_id")
    assert toxic.count() > 10 and out.join(toxic, "doc_id").count() == 0
    assert out.where(F.length("text") != F.col("n_chars")).count() == 0
