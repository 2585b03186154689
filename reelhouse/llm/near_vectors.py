"""Groups of near-identical embeddings by NN-descent.

Vectors are compared within their label only, and equal ones count as one from
the start.  Random hyperplanes deal them into small blocks, whose members give
each other a first list of neighbours.  NN-descent then improves the lists:
neighbours of neighbours are compared, and a better one replaces the worst in a
list, until the lists hardly gain links.  A sample of vectors is compared
with every row to audit the recall; while it is too low, further blocks are
added and the descent goes on.

A list that is full of links is saturated: there may be more links than it
holds.  Its vector is searched for again outside the group it belongs to, until
no link leads out of a group.  The links within a group are then counted
exactly, block by block, without listing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

LEAST_COSINE = 0.93
NEIGHBOURS = 8
# Independent ways to deal the vectors into blocks, per attempt.
DEALS = 10
BLOCK = 400
# The descent goes on while a round adds more than this share of links to the lists.
LEAST_GAIN = 0.01
# Vectors in the audit sample, and the share of their links that must be found.
AUDITED, LEAST_RECALL = 500, 0.995
# An exact count compares at most this many vectors with as many others at a time.
COUNT_BLOCK = 1024


def _units(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit`` for the rows that can link: a label, and a finite vector other than zero."""
    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(batch["vec_id"], batch["label"], batch["embedding"], strict=True):
                x = np.array(values, np.float64)  # a null component becomes NaN
                top = np.abs(x).max(initial=0)
                if 0 < top < np.inf:
                    x = x / top
                    rows.append((vec_id, label, (x / np.linalg.norm(x)).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "label", "unit"])

    return vectors.where("label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")).mapInPandas(
        scaled, "vec_id long, label string, unit binary")


def _codes(seed: int):
    """The side of random hyperplanes that a vector lies on, for each deal; as many planes as its label needs."""
    def codes(units: pd.Series, planes: pd.Series) -> pd.Series:
        out: list = [None] * len(units)
        sizes = units.map(len)
        for size in sizes.unique():
            rows = np.flatnonzero(sizes == size)
            x = _units(units.iloc[rows])
            normals = np.random.default_rng([seed, x.shape[1]]).normal(size=(x.shape[1], DEALS * 40))
            bits = (x @ normals > 0).reshape(len(x), DEALS, 40).astype(np.int64)
            used = np.arange(40) < planes.to_numpy()[rows][:, None, None]
            code = (bits * used) @ (1 << np.arange(40, dtype=np.int64))
            for row, c in zip(rows.tolist(), code, strict=True):
                out[row] = c
        return pd.Series(out)
    return codes


def _nearest(ids: np.ndarray, parts: np.ndarray, x: np.ndarray) -> pd.DataFrame:
    """The nearest members of a block for each member, outside its own part."""
    near = x @ x.T
    near[parts[:, None] == parts] = -2
    k = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    cosine = np.take_along_axis(near, best, axis=1).ravel()
    return pd.DataFrame({"a": np.repeat(ids, k), "b": ids[best].ravel(), "cosine": cosine})[cosine > -2]


def _block_neighbours(group: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([_nearest(same["vec_id"].to_numpy(), same["part"].to_numpy(), _units(same["unit"]))
                      for _, same in group.groupby(group["unit"].map(len))])


def _best(edges: DataFrame) -> DataFrame:
    """The best neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _dealt(units: DataFrame, seed: int) -> DataFrame:
    """Neighbours within the blocks of every deal; a full block is split at random, anew for each deal."""
    sizes = units.groupBy("label").agg(F.count("*").alias("size"))
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / (BLOCK / 2)))).cast("int")
    codes = F.pandas_udf(_codes(seed), "array<long>")
    dealt = units.join(F.broadcast(sizes), "label").select(
        "vec_id", "label", "part", "unit", F.posexplode(codes("unit", planes)).alias("deal", "code"))
    counts = dealt.groupBy("label", "deal", "code").agg(F.ceil(F.count("*") / BLOCK).alias("splits"))
    return dealt.join(counts, ["label", "deal", "code"]).withColumn(
        "split", F.pmod(F.xxhash64("vec_id", "deal", F.lit(seed)), F.col("splits"))).groupBy(
        "label", "deal", "code", "split").applyInPandas(_block_neighbours, "a long, b long, cosine double")


def _compare_around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare all neighbours around a vector; keep what improves somebody's list."""
    for batch in batches:
        found = []
        for around in batch["around"]:
            ids, parts = np.array([m["id"] for m in around]), np.array([m["part"] for m in around])
            x = np.frombuffer(b"".join(m["unit"] for m in around), np.float64).reshape(len(ids), -1)
            worst = np.array([m["worst"] for m in around])
            near = x @ x.T
            i, j = np.nonzero((near > worst[:, None] + 1e-12) & (parts[:, None] != parts))
            found.append(pd.DataFrame({"a": ids[i], "b": ids[j], "cosine": near[i, j]}))
        if found:
            yield pd.concat(found)


def _descend(edges: DataFrame, units: DataFrame) -> DataFrame:
    """One round: join each vector's neighbours, forward and backward, and compare them."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    around = _best(edges.unionByName(back)).select(F.col("a").alias("centre"), F.col("b").alias("vec_id"))
    worst = edges.groupBy("a").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(-1.0).alias("worst"))
    known = units.join(worst, units.vec_id == worst.a).select("vec_id", "part", "unit", "worst")
    groups = around.join(known, "vec_id").groupBy("centre").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "part", "unit", "worst")).alias("around")).select("around")
    return _best(edges.unionByName(groups.mapInPandas(_compare_around, "a long, b long, cosine double")))


def _join_saturated(units: DataFrame, lists: DataFrame, components: DataFrame, seed: int) -> DataFrame:
    """The components once the links are followed that saturated lists have no room for.

    A link is missing from the lists of both its ends only if both are
    saturated.  So those vectors alone are searched for again, each outside its
    component, until no link leads out of one.
    """
    full = lists.where(F.col("cosine") >= LEAST_COSINE).groupBy(F.col("a").alias("vec_id")).agg(
        F.count("*").alias("links")).where(F.col("links") >= NEIGHBOURS)
    saturated = materialize(units.join(full, "vec_id", "left_semi"), "saturated_vectors")
    while True:
        placed = saturated.join(components.select(F.col("id").alias("vec_id"), F.col("component").alias("part")), "vec_id")
        several = placed.groupBy("label").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
        placed = materialize(placed.join(several, "label", "left_semi"), "saturated_vectors")
        edges = materialize(_best(_dealt(placed, seed)), "outer_neighbours")
        outward = materialize(edges.unionByName(_descend(edges, placed)).where(
            F.col("cosine") >= LEAST_COSINE).select("a", "b"), "outer_links")
        if not outward.limit(1).count():
            return components
        components = connected_components(components.select(
            F.col("id").alias("a"), F.col("component").alias("b")).unionByName(outward))
        seed += 1


def _recall(units: DataFrame, components: DataFrame) -> float:
    """Share of an audited vector's links whose two ends were joined, against a comparison with every row.

    This is the mean over the audited vectors that have links, so a large group
    does not hide what small ones have lost.
    """
    sample = units.join(components.select(F.col("id").alias("vec_id"), "component"), "vec_id", "left").select(
        "*", F.coalesce("component", "vec_id").alias("part")).orderBy(F.xxhash64("vec_id")).limit(AUDITED).toPandas()

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["unit"].map(len)
            for (label, size), rows in batch.groupby(["label", sizes]):
                asked = sample[(sample["label"] == label) & (sample["unit"].map(len) == size)]
                if len(asked):
                    linked = _units(asked["unit"]) @ _units(rows["unit"]).T >= LEAST_COSINE
                    linked &= asked["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()
                    joined = linked & (asked["part"].to_numpy()[:, None] == rows["part"].to_numpy())
                    yield pd.DataFrame({"vec_id": asked["vec_id"], "joined": joined.sum(axis=1), "total": linked.sum(axis=1)})

    placed = units.join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", "label", "unit", F.coalesce("component", "vec_id").alias("part"))
    found = placed.mapInPandas(links, "vec_id long, joined long, total long").where("total > 0").groupBy("vec_id").agg(
        (F.sum("joined") / F.sum("total")).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if found is None else found


def _count_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector within one pair of blocks of a component, those to copies included."""
    ids, x = group["vec_id"].to_numpy(), _units(group["unit"])
    mine, other, block = group["mine"].iloc[0], group["other"].iloc[0], group["block"].to_numpy()
    linked = x @ x.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if mine != other:  # pairs inside one block are counted with that block alone
        linked &= block[:, None] != block
    return pd.DataFrame({"vec_id": ids, "n_links": (linked.astype(float) @ group["copies"].to_numpy(float)).astype(np.int64)})


def _descend_fully(edges: DataFrame, units: DataFrame) -> DataFrame:
    """Rounds of descent until the neighbour lists hardly gain links."""
    linked = edges.where(F.col("cosine") >= LEAST_COSINE).count()
    while True:
        edges = materialize(_descend(edges, units), "neighbours")
        before, linked = linked, edges.where(F.col("cosine") >= LEAST_COSINE).count()
        if linked <= (1 + LEAST_GAIN) * before:
            return edges


def near_vector_components(vectors: DataFrame) -> DataFrame:
    """Each vector's number of links and the smallest id it can reach by them.

    ``vectors`` holds ``vec_id`` (a whole number, unique), ``embedding`` and
    ``label``.  Two vectors are linked if their labels are equal, their widths
    too, and their cosine is at least 0.93.  Rows without a label, and vectors
    that are null, empty, zero or hold a null or non-finite component, link
    with nothing.  Returns ``vec_id, n_links, component_id`` for every row.
    """
    ship_library(vectors.sparkSession)
    rows = materialize(unit_vectors(vectors), "unit_vectors")
    # Equal vectors go by the smallest id among them.
    units = materialize(rows.groupBy("label", "unit").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "different_vectors")
    single = units.withColumn("part", F.col("vec_id"))
    edges, components, seed = None, None, 0
    while True:
        dealt = _dealt(single, seed)
        edges = materialize(_best(dealt if edges is None else edges.unionByName(dealt)), "neighbours")
        better = _descend_fully(edges, single)
        links = better.unionByName(edges).where(F.col("cosine") >= LEAST_COSINE).select("a", "b")
        if components is not None:  # what earlier attempts have joined
            links = links.unionByName(components.select(F.col("id").alias("a"), F.col("component").alias("b")))
        components = _join_saturated(units, better, connected_components(links), seed)
        if _recall(units, components) >= LEAST_RECALL:
            break
        edges, seed = better, seed + 1

    counts = components.groupBy("component").agg(F.ceil(F.count("*") / COUNT_BLOCK).cast("int").alias("blocks"))
    placed = units.join(components.withColumnRenamed("id", "vec_id"), "vec_id").join(counts, "component").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = placed.select("vec_id", "unit", "copies", "component", "block", F.least("block", "with").alias("mine"),
                          F.greatest("block", "with").alias("other")).groupBy(
        "component", "mine", "other").applyInPandas(_count_links, "vec_id long, n_links long").groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"))
    found = units.join(links, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "label", "unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    of_rows = rows.join(found, ["label", "unit"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(of_rows, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical embeddings, of which the one with the smallest id is kept."""
    found = near_vector_components(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.expr("vec_id = component_id"))
