"""Laws the jobs must keep: idempotent upserts, equal answers by different plans, exact round trips."""

import datetime as dt
import os
import re
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reelhouse.operators.merge import dense_index
from reelhouse.operators.topk import blocked_cosine_topk
from reelhouse.plans import search, store_updates
from reelhouse.plans.store_stats import EmptyStoreError, store_load_report
from reelhouse.sources import catalog_csv
from reelhouse.sources.spec import MissingSpecError, load_spec
from reelhouse.sources.tables import read_table
from reelhouse.streaming import store_upserts

STORE_SCHEMA = ("id long, tconst string, primary_title string, start_year long, genres array<string>, "
                "directors array<string>, actors array<string>, embedding array<float>")
FEED_SCHEMA = ("seq long, arrived_at timestamp_ntz, updated_at timestamp_ntz, tconst string, "
               "primaryTitle string, startYear string, genres string, directors string, actors string, "
               "embedding array<float>")
V = [1.0] * 73
W = [0.5] * 73


def _canon(v):
    # Scores computed in different matrix blocks may differ in the last bits.
    return round(v, 12) if isinstance(v, float) else v


def _rows(df, order="tconst"):
    keys = [order] if isinstance(order, str) else list(order)
    if "id" in df.columns and "id" not in keys:
        keys.append("id")
    return [tuple(_canon(v) for v in r) for r in df.orderBy(*keys).collect()]


def test_upsert_rules(spark):
    store = spark.createDataFrame([
        (1, "tt1", "Old", 1990, ["Drama"], ["Ada"], ["Bo"], V),
        (2, "tt2", "Keep", 1991, [], [], [], V),
        (3, "tt3", "Swap", 1992, [], [], [], V),
    ], STORE_SCHEMA)
    t = dt.datetime(2026, 2, 1)
    feed = spark.createDataFrame([
        (10, t, t, "tt1", "New", None, "Comedy|Drama", "", None, None),
        (11, t, t, "tt3", "Swap", "1992", "", "", "", W),
        (12, t, t, "tt9", "First", "2001", "", "", "", None),
        (13, t, t, "tt9", "Second", "2002.0", "", "", "", None),
        (13, t, t, "tt9", "Second", "2002.0", "", "", "", None),
        (14, t, t, "tt8", "", "199x", "A|B", "X|Y", "", [1.0] * 72),
    ], FEED_SCHEMA)
    merged = {r["tconst"]: r for r in store_updates.merged_store(store, feed).collect()}
    assert merged["tt1"]["primary_title"] == "New" and merged["tt1"]["start_year"] is None
    assert merged["tt1"]["embedding"] == V and merged["tt1"]["genres"] == ["Comedy", "Drama"]
    assert merged["tt1"]["directors"] == [] and merged["tt1"]["actors"] == []
    assert merged["tt2"]["primary_title"] == "Keep"
    assert merged["tt3"]["embedding"] == W
    assert merged["tt9"]["primary_title"] == "Second" and merged["tt9"]["start_year"] == 2002
    assert merged["tt8"]["primary_title"] is None and merged["tt8"]["embedding"] is None
    assert {merged["tt8"]["id"], merged["tt9"]["id"]} == {4, 5} and merged["tt8"]["id"] == 4
    assert len(merged) == 5


def test_upsert_is_idempotent(spark, sf0001):
    store = read_table(spark, sf0001, "movie_store")
    feed = read_table(spark, sf0001, "catalog_feed")
    once = store_updates.merged_store(store, feed)
    twice = store_updates.merged_store(once, feed)
    assert _rows(once) == _rows(twice)


def test_stream_upserts_survive_splits_and_restarts(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed = pq.read_table(os.path.join(sf0001, "catalog_feed.parquet")).to_pandas()
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    # Deliver the feed in three files, newest deliveries first, to scramble batch order.
    for i, part in enumerate(np.array_split(feed.iloc[::-1], 3)):
        part.to_parquet(os.path.join(feed_dir, f"part-{i}.parquet"), index=False)
    schema = read_table(spark, sf0001, "catalog_feed").schema
    store = read_table(spark, sf0001, "movie_store")
    batch = store_updates.merged_store(store, read_table(spark, sf0001, "catalog_feed"))

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)

    stored_ids = store.select("id")
    cols = ["tconst", "primary_title", "start_year", "genres", "directors", "actors", "embedding"]
    for compact_every in (0, 2):
        state = os.path.join(scratch, f"state-{compact_every}")
        first = store_upserts.run_store_upserts(spark, store, stream(), state, compact_every)
        again = store_upserts.run_store_upserts(spark, store, stream(), state, compact_every)
        for result in (first, again):
            if compact_every == 0:
                assert _rows(result) == _rows(batch)
                continue
            # Titles first inserted into an earlier base get their ids there: fresh and unique,
            # but not the one-shot numbering.
            assert _rows(result.join(stored_ids, "id")) == _rows(batch.join(stored_ids, "id"))
            assert sorted(map(tuple, result.select(cols).collect()), key=str) == \
                sorted(map(tuple, batch.select(cols).collect()), key=str)
            assert result.select("id").distinct().count() == result.count()
    shutil.rmtree(scratch)


def test_grid_and_broadcast_plans_agree(spark, sf0001):
    store = read_table(spark, sf0001, "movie_store")
    queries = search.similar_queries(read_table(spark, sf0001, "rec_requests"), store)
    items = search.searchable_items(store, 73, ())
    fast = blocked_cosine_topk(queries, items, single_cell=True)
    grid = blocked_cosine_topk(queries, items, single_cell=True, broadcast_limit=0,
                               max_block_queries=7, max_block_items=50)
    key = ["qid", "rank"]
    assert _rows(fast, key) == _rows(grid, key)
    seeds = queries.select("qid", "exclude")
    assert fast.join(seeds, "qid").where(F.col("tconst") == F.col("exclude")).count() == 0


def test_batch_answers_equal_single_answers(spark, sf0001):
    batch = search.recommend_batch(spark, sf0001)
    similar = search.recommend_similar(spark, sf0001)
    attrs = search.recommend_by_attributes(spark, sf0001)
    key = ["request_id", "rank"]
    assert _rows(batch, key) == _rows(similar.unionByName(attrs), key)


def test_catalog_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/catalog"
    # Made-up titles and names chosen to break naive CSV handling.
    rows = spark.createDataFrame([
        ("tt1", '"Quoted" start', 1999, ["A", "nan", None], ["X|Y"], []),
        ("tt2", "NA", None, None, None, ["  padded  "]),
        ("tt3", "null", 0, [], ["a,b"], ["multi\nline"]),
        ("tt4", None, 2001, ["Drama"], [], []),
        ("tt5", "", 2002, ["Drama"], [], []),
    ], "tconst string, primaryTitle string, startYear long, genres array<string>, directors array<string>, "
       "actors array<string>")
    text = catalog_csv.catalog_text_rows(rows)
    catalog_csv.write_catalog_csv(text, out)
    back = catalog_csv.read_catalog_text(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, text.collect()), key=str)
    typed = {r["tconst"]: r for r in catalog_csv.read_catalog_csv(spark, out).collect()}
    assert typed["tt1"]["genres"] == ["A"] and typed["tt1"]["directors"] == ["X", "Y"]
    assert typed["tt2"]["startYear"] == 0 and typed["tt2"]["genres"] == []
    assert typed["tt3"]["directors"] == ["a,b"] and typed["tt5"]["primaryTitle"] == ""


def test_dense_index_is_partition_independent(spark):
    df = spark.range(0, 500).select(F.format_string("k%05d", F.col("id") * 7 % 500).alias("key"))
    a = dense_index(df, "key", partitions=7).orderBy("key").collect()
    b = dense_index(df.repartition(3), "key", partitions=2).orderBy("key").collect()
    assert [r["_index"] for r in a] == list(range(500)) == [r["_index"] for r in b]


def test_missing_spec_type_fails(spark):
    spec = spark.createDataFrame([("genre_classes", "[\"A\"]", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
                                 "metadata_type string, data string, created_at timestamp_ntz, updated_at timestamp_ntz")
    with pytest.raises(MissingSpecError):
        load_spec(spec)


def test_empty_store_report_fails(spark):
    empty_dir = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], STORE_SCHEMA).write.parquet(os.path.join(empty_dir, "movie_store.parquet"))
    with pytest.raises(EmptyStoreError):
        store_load_report(spark, empty_dir)


def _spelled_out(pattern: str) -> str:
    """A title pattern as a regular expression of Python."""
    parts = re.findall(r"\\.|.", pattern, re.DOTALL)
    return "".join({"%": ".*", "_": "."}.get(p, re.escape(p[-1])) for p in parts)
