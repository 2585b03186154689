import os
import re
from collections import Counter
from math import floor, log

import duckdb
import numpy as np
import pytest

from reelhouse.llm import ranked_search
from reelhouse.llm.ranked_search import RANKED_SEARCH_SQL, rank_documents, search_benchmark, terms
from reelhouse.llm.score_grid import ScoreGrid


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_benchmark_search_equals_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    with duckdb.connect() as con:
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        want = con.execute(RANKED_SEARCH_SQL).fetchall()
    assert sorted(map(tuple, search_benchmark(spark, folder).collect())) == sorted(want)


def brute_force(documents, queries, k=20):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    docs = [(i, Counter(split(lower(t)))) for i, t in documents]
    n, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    holding = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in set(queries):
        scores = [(sum(floor(1000 * log((2 * n + 2) / (2 * holding[w] + 1))) * (
            10 ** 9 * c[w] // (1000 * c[w] + 12 * (75 + 25 * c.total() * n // total)))
            for w in split(lower(text)) if w in c), i) for i, c in docs]
        best = sorted((-s, i is None, i or 0, i) for s, i in scores if s > 0)[:k]
        out += [(item, rank, b[3], -b[0]) for rank, b in enumerate(best, 1)]
    return sorted(out, key=str)


def test_odd_rows_ties_and_several_blocks(spark, monkeypatch):
    random = np.random.default_rng(2)
    text = lambda size: " ".join(f"W{int(w)}é" for w in random.zipf(1.3, size) % 500)
    documents = [(int(i), text(random.integers(1, 60))) for i in random.permutation(400)]
    documents += [(400 + i, "the same text of many copies") for i in range(60)]
    documents += [(None, "the same text of many copies"), (500, None), (501, ""), (502, "..!"), (7, "w1é w2é"), (7, "w1é w2é")]
    queries = [(i, text(12)) for i in range(12)] + [(20, "SAME copies, same copies"), (21, None), (22, "-"), (0, "w1é"), (0, "w1é")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = brute_force(documents, queries)
    assert sorted(map(tuple, rank_documents(docs, asked).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    assert sorted(map(tuple, rank_documents(docs, asked).collect()), key=str) == want
    assert rank_documents(docs.limit(0), asked).count() == 0 == rank_documents(docs, asked.limit(0)).count()


def test_grid_finds_the_best_columns_in_order():
    random = np.random.default_rng(6)
    values = random.integers(0, 9, (70, 300)) * (random.random((70, 300)) < 0.2)
    row, column = np.nonzero(values)
    grid = ScoreGrid(row, column, values[row, column])
    ids = np.sort(random.choice(10_000, 300, replace=False))
    for k in (1, 5, 400):
        rows, times = random.choice(70, 9, replace=False), random.integers(1, 4, 9)
        scores = times @ values[rows]
        want = sorted(((int(s), int(i)) for s, i in zip(scores, ids) if s), key=lambda b: (-b[0], b[1]))[:k]
        assert grid.best(rows, times, k, ids, []) == want


def test_long_texts_are_split_in_pieces(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 7)
    assert [w for some in terms("Ab1,c\x00Öl x-Y".encode() * 9 + b" end") for w in some][-5:] == [
        b"c", "Öl".encode(), b"x", b"y", b"end"]
