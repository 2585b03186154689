"""Near-duplicate documents by SetSketch registers over word shingles.

Every document's set of five-word shingles is summarised in registers: the
least of exponentially spaced hash values, truncated to small integers.  Two
registers are equal about as often as the sets overlap, so bands of registers
bring similar documents together, and the counts of larger, smaller and equal
registers give the most likely similarity of a pair.  Links are confirmed on
the full sets.

Equal sets are one class from the start.  Each class is first confirmed
against the leader of its fullest shared band, which joins large groups of
near copies without comparing their members to each other.  What the bands
hold besides is compared inside the bands, only across groups not yet joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

SHINGLE_WORDS = 5
# Documents are linked at this similarity of their shingle sets, in percent.
LINK_PERCENT = 75
# Bands x registers per band: a pair at the threshold shares a band with a
# probability of 0.9998, one at 0.85 practically always.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
# Ratio between successive register values.
BASE = 1.001
# Pairs whose estimate lies further below the threshold than four standard
# errors of the estimate are not confirmed.
LEAST_ESTIMATE = LINK_PERCENT / 100 - 4 * np.sqrt(0.75 * 0.25 / REGISTERS)
# Members of a band that are compared in one task; larger bands are compared
# block by block.
BLOCK = 400

_random = np.random.default_rng(5)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def _powers(of: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, of)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(data: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Letters A to Z are lower-cased and words are separated by ASCII white
    space.  A text with fewer words than a shingle has one, its whole word
    sequence; a text without words has none.
    """
    words = data.lower().split() if data else []
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(line == 32), len(line))
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    first, last = starts[:n], ends[-n:]
    # Prefix sums of a polynomial hash give the hash of any stretch of bytes.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[line] * _powers(_STEP, len(line)))))
    h = (sums[last] - sums[first]) * _powers(_BACK, len(line))[first]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return np.unique(h)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set: mergeable by taking the larger of each."""
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    spaced = -np.log1p(-(least + 0.5) / 2.0 ** 32)  # exponential instead of uniform values
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similarity(above, below, equal, size_a, size_b) -> np.ndarray:
    """Maximum-likelihood similarity from register comparisons and the two set sizes."""
    a = size_a / (size_a + size_b)
    grid = np.linspace(0.4, 1.0, 61)[:, None]
    grid = np.minimum(grid, np.minimum(a / (1 - a), (1 - a) / a))

    def chance(share):
        return -np.log1p(-np.clip(share, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(a - (1 - a) * grid), chance(1 - a - a * grid)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))
    return np.take_along_axis(grid, fit.argmax(axis=0)[None], axis=0)[0]


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, data in zip(batch["doc_id"], batch["data"], strict=True):
            found = shingles(data)
            if len(found):
                values = registers(found)
                bands = values.reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
                keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                for column in bands.T:
                    keys = (keys + column) * _STEP
                    keys ^= keys >> np.uint64(29)
                rows.append((doc_id, len(found), int(found.sum().view(np.int64)), values.tobytes(),
                             keys.view(np.int64)))
            else:
                rows.append((doc_id, 0, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "registers", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingles(d).tobytes() for d in batch["data"]]})


def _linked(a: bytes, b: bytes) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if 100 * min(len(x), len(y)) < LINK_PERCENT * max(len(x), len(y)):
        return False
    both = len(x) + len(y) - len(np.union1d(x, y))
    return 100 * both >= LINK_PERCENT * (len(x) + len(y) - both)


def _all_linked(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_linked(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _band_links(group: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between members of one band (or two of its blocks) that are not joined yet."""
    ids, sets = group["id"].to_numpy(), group["shingles"].tolist()
    parts, blocks = group["part"].to_numpy().copy(), group["block"].to_numpy()
    values = np.frombuffer(b"".join(group["registers"]), "<u2").reshape(len(group), REGISTERS)
    sizes = np.array([len(s) // 8 for s in sets], float)
    mixed = group["other"].iloc[0] != group["mine"].iloc[0]
    links = []
    for i in range(len(group) - 1):
        rest = np.arange(i + 1, len(group))
        rest = rest[(parts[rest] != parts[i]) & ((blocks[rest] != blocks[i]) | (not mixed))]
        if not len(rest):
            continue
        above = (values[i] > values[rest]).sum(axis=1)
        below = (values[i] < values[rest]).sum(axis=1)
        likely = likely_similarity(above, below, REGISTERS - above - below, sizes[i], sizes[rest])
        order = np.argsort(-likely, kind="stable")
        for j in rest[order][likely[order] >= LEAST_ESTIMATE].tolist():
            if parts[i] != parts[j] and _linked(sets[i], sets[j]):
                links.append((ids[i], ids[j]))
                parts[parts == parts[j]] = parts[i]
    return pd.DataFrame(links, columns=["a", "b"])


def with_row_ids(documents: DataFrame) -> tuple[DataFrame, int]:
    """Add ``row_id``: the ``doc_id``, or for a row without one a number of its own above all ids.

    Also returns the first number that stands for a missing id.
    """
    doc_id = F.col("doc_id").cast("long")
    top, missing = documents.agg(F.max(doc_id), F.count_if(doc_id.isNull())).first()
    first = 0 if top is None else top + 1
    numbered = documents.withColumn("row_id", doc_id)
    if missing:
        numbered = numbered.where("row_id is not null").unionByName(materialize(documents.where(doc_id.isNull()).withColumn(
            "row_id", F.monotonically_increasing_id() + F.lit(first)), "rows_without_id"))
    return numbered, first


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: one with the smallest id, or any if none has an id.

    Rows are told apart by their id and text, so different texts under one id
    are different documents, and of rows that repeat both one stays.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text").alias("key")
    found = near_duplicate_components(documents.select(key, "text").withColumnRenamed("key", "doc_id")).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    rows = documents.select(key, "doc_id").groupBy("key").agg(F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"))
    kept = materialize(rows.join(found, "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("best")).select("best.key", "best.copies"),
        "kept_documents")
    left = documents.select(F.struct("*").alias("row"), key).join(kept, "key")
    once = left.where("copies = 1").select("key", "row")
    repeated = left.where("copies > 1").groupBy("key").agg(F.first("row").alias("row"))
    return once.unionByName(repeated).select("row.*")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles and the smallest id it is linked to, directly or not.

    ``documents`` holds ``doc_id`` (a whole number, unique) and ``text``.
    Returns ``doc_id, n_shingles, component_id``.  A null text, or one without
    words, has no shingles and stands alone.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("data"))
    sketched = materialize(texts.mapInPandas(
        _sketch, "doc_id long, n_shingles long, content long, registers binary, bands array<long>"), "sketches")
    key = ["n_shingles", "content"]
    classes = materialize(sketched.where("n_shingles > 0").groupBy(*key).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "registers", "bands")).alias("c")).select(
        F.col("c.doc_id").alias("id"), *key, "c.registers", "c.bands"), "sketch_classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.count("*").alias("members"), F.min_by("id", F.xxhash64("id", "band")).alias("leader")).where("members > 1")
    members = materialize(banded.join(shared, "band"), "shared_bands")
    sets = materialize(
        texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
        .select(F.col("doc_id").alias("id"), "data").mapInPandas(_sets, "id long, shingles binary"), "shingle_sets")

    # First every class against one leader: that of the bands they share most.
    confirmed = F.pandas_udf(_all_linked, "boolean")
    nearest = members.where("id <> leader").groupBy("id", "leader").agg(F.count("*").alias("n")).groupBy("id").agg(
        F.max_by("leader", F.struct("n", -F.col("leader"))).alias("leader"))
    first = materialize(
        nearest.join(sets, "id").join(
            sets.select(F.col("id").alias("leader"), F.col("shingles").alias("others")), "leader")
        .where(confirmed("shingles", "others")).select(F.col("id").alias("a"), F.col("leader").alias("b")), "leader_links")
    parts = connected_components(first)

    # Then what shares a band but is not joined yet.
    placed = members.join(parts, "id", "left").select(
        "id", "band", F.coalesce("component", "id").alias("part"))
    open_bands = placed.groupBy("band").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("members")).where("low <> high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = placed.join(open_bands, "band").select(
        "id", "band", "part", blocks.alias("blocks"), F.pmod(F.hash("id"), blocks).alias("block")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block")).select(
        "id", "band", "part", "block", F.least("block", "other_block").alias("mine"),
        F.greatest("block", "other_block").alias("other"))
    second = placed.join(sets, "id").join(classes.select("id", "registers"), "id").groupBy(
        "band", "mine", "other").applyInPandas(_band_links, "a long, b long")
    components = connected_components(first.unionByName(materialize(second, "band_links")))

    joined = classes.select("id", *key).join(components, "id", "left").select(
        *key, F.coalesce("component", "id").alias("component_id"))
    return sketched.select("doc_id", *key).join(joined, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the one with the smallest id is kept.

    Documents without an id take part; a group in which none has one has a null ``component_id``.
    """
    numbered, first = with_row_ids(read_table(spark, tables_dir, "documents"))
    found = near_duplicate_components(numbered.select(F.col("row_id").alias("doc_id"), "text"))
    known = [F.when(F.col(c) < first, F.col(c)).alias(c) for c in ("doc_id", "component_id")]
    return found.select(known[0], "n_shingles", known[1], F.expr("doc_id = component_id").alias("kept"))
