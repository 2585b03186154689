import hashlib
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.fingerprints import (
    EDITED_TEXTS_SQL, compare_neighbours, count_differing, digests, fingerprint_documents, sketches)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_equal_sql_and_tell_edits_from_other_texts(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        want = con.execute(EDITED_TEXTS_SQL).fetchall()
        texts = dict(con.execute("SELECT doc_id, coalesce(text, '') FROM documents").fetchall())
    found = fingerprint_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    names = {}
    for r in found:
        assert names.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert len(set(names.values())) == len(names)
    edited, following = (np.array([r[c] for r in found]) for c in ("near_edited", "near_next"))
    assert (edited > following).mean() > 0.97 and np.median(edited) > 0.3 and np.median(following) < 0.05


def test_peeling_counts_every_difference(spark):
    random = np.random.default_rng(1)
    lines = lambda n: "\n".join(f"line {random.integers(1 << 40)} of a long enough text" * 3 for _ in range(n))
    shared = lines(30)
    pairs = [(shared, shared), (shared, ""), ("", ""), (shared + "\n" + lines(3), shared), (shared, shared + "\n" + lines(1))]
    table = spark.createDataFrame([(i, "next", *p) for i, p in enumerate(pairs)], "row long, pair string, a string, b string").select(
        "row", "pair", digests(F.col("a")).alias("a"), digests(F.col("b")).alias("b"))
    want = {r[0]: r[1] for r in table.select(
        "row", F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))).collect()}
    both = table.select("row", "pair", F.explode(F.concat("a", "b")).alias("digest"))
    cells = sketches(both, "row", "pair").select(
        "row", "pair", (F.size("cells") / 3).cast("int").alias("size"), F.posexplode("cells").alias("cell", "value")).where("value <> 0")
    found = {r["row"]: r["found"] for r in count_differing(cells).collect()}
    # Equal sketches leave no cells; thirty lines are too many for a small sketch.
    assert found.keys() == {1, 3, 4} and found[1] is None and found[3] == want[3] and found[4] == want[4]


def test_neighbours_of_odd_rows(spark, words):
    long = "\n".join(words(12, i) for i in range(3000))
    rows = [(5, "abcd", "x"), (-7, "öä漢字é", "x"), (9, None, "x"), (10, "", "x"), (11, long, "x"), (12, long, "x"), (13, long[:-40] + "end", None),
            (None, "no id", "x"), (1 << 40, "last one", "x"), (20, "twice", "x"), (20, "twice", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(4)
    out = compare_neighbours(table).collect()
    order = sorted(rows, key=lambda r: -(1 << 63) if r[0] is None else r[0])
    want = []
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        want.append((doc_id, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in out), key=str) == sorted(want, key=str)
    near = {r.doc_id: (r.near_edited, r.near_next) for r in out}
    assert near[11][1] == 1.0 and 0.99 < near[12][1] < 1.0 and 0.4 < near[12][0] and near[9] == (1.0, 1.0)
    assert near[13][1] < 0.01 and 0.3 < near[13][0] < 0.7
    assert compare_neighbours(table.limit(0)).count() == 0
    assert [r.near_next for r in compare_neighbours(table.where("doc_id = 5")).collect()] == [1.0]
