"""The corpus pipeline: from raw documents to packed training tokens.

Each stage takes the documents that its predecessor kept and is written as
Parquet before the next one reads it.  ``run`` applies all stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, contamination, near_duplicates, repeated_text, toxicity
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones scores as toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever the columns of a row are called, they stay
    return toxicity.score_toxicity(rows, model).where("toxicity < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, one with the smallest id, of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; characters cut in half go too."""
    cut = repeated_text.without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row"))).select(
        "row", repeated_text.as_text("kept").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids and their number to every document."""
    return byte_bpe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", remove_repeated_text),
    ("contamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a table folder and return the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
