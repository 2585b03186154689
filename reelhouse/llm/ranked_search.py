"""Ranked lexical search: the documents that match each query text best.

A document scores the sum of what the query's terms add: rare terms weigh
more, repeats of a term count less and less, and long documents are held back
a little.  All of it is whole-number arithmetic, so scores are the same in any
order of addition and on any machine.

Documents are read once for their term counts.  Each task then lays its
documents out as grids of terms and documents (:mod:`reelhouse.llm.score_grid`)
and returns only the best few of every query; a ranked window joins these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.score_grid import ScoreGrid
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

RESULTS = 20
# Distinct query terms that are broadcast at once; more queries are searched in further passes.
BLOCK_TERMS = 1_000_000
# Occupied cells of one grid, and the product of its documents and the terms of the longest query.
GRID_CELLS, GRID_PATHS = 1 << 20, 1 << 24
# Bytes of a text that are split into terms at once.
PIECE_BYTES = 1 << 20
# Stands for a missing document id, which comes last among equal scores.
NO_ID = (1 << 63) - 1

# Terms are runs of ASCII letters, digits and any characters beyond ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(data: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in order, some at a time."""
    line, at = (data or b"").translate(_TERM_BYTES), 0
    while at < len(line):
        end = line.find(b" ", at + PIECE_BYTES)
        end = len(line) if end < 0 else end
        yield line[at:end].split()
        at = end


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for query, data in zip(batch["query"], batch["data"], strict=True):
            words = pd.Series([w for some in terms(data) for w in some], dtype=object).value_counts()
            yield pd.DataFrame({"query": query, "term": words.index.to_numpy(object), "times": words.to_numpy()})


def _postings(numbers):
    """Per document: its number of terms, and the query terms in it with their counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = numbers.value.get
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], batch["data"], strict=True):
                n, found = 0, [np.zeros(0, np.int64)]
                for some in terms(data):
                    n += len(some)
                    at = np.fromiter(map(number, some, repeat(-1)), np.int64, len(some))
                    found.append(at[at >= 0])
                at, times = np.unique(np.concatenate(found), return_counts=True)
                rows.append((doc_id, n, at, times))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "times"])
    return count


def _grids(batch: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
    """Rows ordered by id, as many at a time as fit a grid."""
    batch = batch.sort_values("doc_id")
    cells = np.cumsum(batch["terms"].map(len).to_numpy())
    part = np.maximum(cells // GRID_CELLS, np.arange(len(batch)) // most)
    for _, rows in batch.groupby(part, sort=True):
        yield rows


def _search(queries, weights, documents: int, all_terms: int, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight, asked = weights.value, queries.value
        best = {query: [] for query, _, _ in asked}
        most = max(1, GRID_PATHS // max(len(rows) for _, rows, _ in asked))
        for batch in batches:
            for docs in _grids(batch, most):
                sizes = docs["terms"].map(len).to_numpy()
                if not sizes.sum():
                    continue
                row, times = np.concatenate(docs["terms"].tolist()), np.concatenate(docs["times"].tolist())
                held = np.array([75 + 25 * n * documents // all_terms for n in docs["n_terms"].tolist()])
                value = weight[row] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(held, sizes)))
                column, ids = np.repeat(np.arange(len(docs)), sizes), docs["doc_id"].to_numpy()
                grid = ScoreGrid(row[value > 0], column[value > 0], value[value > 0])
                for query, rows, repeats in asked:
                    best[query] = grid.best(rows, repeats, k, ids, best[query])
        found = [(query, doc_id, score) for query, rows in best.items() for score, doc_id in rows]
        if found:
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"])
    return search


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id, rank, doc_id, score``.

    ``documents`` holds ``doc_id`` and ``text``, ``queries`` ``item_id`` and
    ``text``; further columns are ignored.  Only scores above 0 are returned,
    equal ones by ascending ``doc_id``, documents without an id last.  Null or
    empty texts match nothing.  Every row is a document of its own, also where
    ids repeat; equal query rows are answered once, and different texts under
    one ``item_id`` are each ranked from 1.
    """
    spark = documents.sparkSession
    ship_library(spark)
    asked = materialize(queries.select("item_id", F.col("text").cast("binary").alias("data")).distinct().withColumn(
        "query", F.xxhash64("item_id", "data")), "ranked_queries")
    counted = materialize(asked.select("query", "data").mapInPandas(
        _term_counts, "query long, term binary, times long"), "query_terms")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                             F.col("text").cast("binary").alias("data"))
    blocks = math.ceil(counted.count() / BLOCK_TERMS)
    found = [_search_block(texts, counted.where(F.pmod("query", F.lit(blocks)) == block), k) for block in range(blocks)]
    results = spark.createDataFrame([], "query long, doc_id long, score long")
    for part in found:
        results = results.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search_block(texts: DataFrame, counted: DataFrame, k: int) -> DataFrame:
    """Candidates for one block of queries, whose terms fit a broadcast."""
    context = texts.sparkSession.sparkContext
    block = counted.toPandas()
    block["row"], words = pd.factorize(block["term"])
    numbers = context.broadcast({word: i for i, word in enumerate(words)})
    postings = materialize(texts.mapInPandas(
        _postings(numbers), "doc_id long, n_terms long, terms array<int>, times array<long>"), "ranked_postings")
    documents, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = np.zeros(len(words), np.int64)
    for row, n in postings.select(F.explode("terms").alias("row")).groupBy("row").count().collect():
        holding[row] = n
    weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holding.tolist()])
    asked = [(query, rows["row"].to_numpy(), rows["times"].to_numpy()) for query, rows in block.groupby("query")]
    return postings.where(F.size("terms") > 0).mapInPandas(
        _search(context.broadcast(asked), context.broadcast(weights), documents, all_terms, k),
        "query long, doc_id long, score long")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most in their words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


# The same ranking by comparing every item with every document that shares a term.
RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, whole GROUP BY term),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), whole GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
