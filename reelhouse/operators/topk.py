"""Cosine top-k of many query vectors against many item vectors.

Exact search deals the queries to tasks, and each task reads the packed items
one after another.  It only keeps the best items of its queries so far, so
neither copies of the items nor candidates pile up on disk.

Approximate search puts queries and items in *cells*: items in that of their
nearest centroid, each query in the cells it probes.  A cell can be arbitrarily
large (one may hold a third of all items), so every cell is cut into blocks on
both sides, and each block of queries meets each block of items of its cell in
one task.  Vectors travel packed, many to a row, and blocks are as large as a
task's memory allows, because each side is copied once per block of the other.

A task compares a few queries with a few items at a time by a matrix product
in single precision.  Whatever may still belong to a query's best ``k`` within
the rounding error is scored again in double precision, so results are exact.
It emits at most ``k`` rows per query, whatever the number of ties; the final
ranking is a window over those.  Titles and other payload join the ranked rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.workspace import materialize, ship_library

MAX_K = 50
# Largest query set shipped whole to every task: a few megabytes of vectors.
# Larger sets use the block grid, which has no size limit.
BROADCAST_QUERY_LIMIT = 20000
# Scores are ordered after rounding to this many decimals, so mathematically
# equal scores computed in different summation orders tie exactly and fall
# back to the key order.
SCORE_DECIMALS = 12
# Numbers in the vectors of one block: some 50 MB in single precision.
BLOCK_NUMBERS = 12_000_000
# Pairs that are worth a task of their own.
TASK_PAIRS = 20_000_000
# Items in one packed row, queries of one task and items that it reads in exact search.
PACKED_ITEMS, TASK_QUERIES, TASK_ITEMS = 1000, 20_000, 2_000_000
# Queries and items of one matrix product, and pairs scored in double precision at once.
QUERY_CHUNK, ITEM_CHUNK, PAIR_CHUNK = 512, 1024, 65_536
# Items of a product that are looked at as a whole first; divides ITEM_CHUNK.
GROUP = 16

CANDIDATES = "qid long, k int, id long, item long, tconst string, similarity double, score_key double"
ARROW_CANDIDATES = pa.schema([("qid", pa.int64()), ("k", pa.int32()), ("id", pa.int64()), ("item", pa.int64()),
                              ("tconst", pa.string()), ("similarity", pa.float64()), ("score_key", pa.float64())])
RANKED = ARROW_CANDIDATES.append(pa.field("rank", pa.int32()))
PACKED = "cell int, sub int, copies int, numbers binary, names array<string>, vectors binary"


def _no_candidates() -> pd.DataFrame:
    return ARROW_CANDIDATES.empty_table().to_pandas()


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(_squares(vectors))


def _units(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.divide(vectors, lengths[:, None], out=np.empty(vectors.shape, np.float32), casting="same_kind")


def _first_of_each(query: np.ndarray, item: np.ndarray, score: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Positions of each query's best pairs, up to its limit, sorted by query and rank; equal scores by item."""
    order = np.lexsort((item, -np.round(score, SCORE_DECIMALS), query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < limits[ordered]]


def best_pairs(queries: np.ndarray, limits: np.ndarray, hidden: np.ndarray, items: np.ndarray,
               least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, item and cosine of each query's best items; equal cosines in item order.

    ``hidden`` holds per query the first and the end of a range of items it must not find,
    ``least`` the cosine below which it needs none.
    No vector may have length 0.
    """
    used = queries.any(axis=0)  # places where all queries are zero add nothing to a product
    item_squares, query_squares = _squares(items), _squares(queries)
    query_lengths = np.sqrt(query_squares)
    item_units = np.zeros((-(-len(items) // GROUP) * GROUP, np.count_nonzero(used)), np.float32)
    item_units[:len(items)] = _units(items, np.sqrt(item_squares))[:, used]
    queries, items = queries[:, used], items[:, used]
    slack = (queries.shape[1] + 8) * 2.0 ** -23  # twice the rounding error of a product in single precision
    # Queries with like limits go together, so that none waits for another's many results.
    by_limit, found = np.argsort(limits, kind="stable"), []
    for begin in range(0, len(queries), QUERY_CHUNK):
        rows = by_limit[begin:begin + QUERY_CHUNK]
        chunk, most, (first, end) = queries[rows], limits[rows], hidden[rows].T
        units, k = _units(chunk, query_lengths[rows]).T, int(most[-1])
        hiding = np.flatnonzero(first < end)
        floor = np.full(len(rows), -2.0, np.float32) if least is None else (least[rows] - slack).astype(np.float32)
        query, item, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(items), ITEM_CHUNK):
            near = item_units[start:start + ITEM_CHUNK] @ units
            near[len(items) - start:] = -3
            for q in hiding[(first[hiding] < start + len(near)) & (end[hiding] > start)]:
                near[max(0, first[q] - start):end[q] - start, q] = -3
            if start == 0 and len(near) > k:
                floor = np.maximum(floor, np.partition(near.T, -k, axis=1)[:, -k] - 2 * slack)
            # Few groups of items hold anything for a query once its best are known.
            groups = near.reshape(-1, GROUP, len(rows))
            group, able = np.nonzero(groups.max(axis=1) >= floor)
            for part in range(0, len(able), PAIR_CHUNK // GROUP):
                g, q = group[part:part + PAIR_CHUNK // GROUP], able[part:part + PAIR_CHUNK // GROUP]
                at, i = np.nonzero(groups[g, :, q] >= floor[q, None])
                q, i = q[at], g[at] * GROUP + i + start
                product = np.einsum("ij,ij->i", chunk[q], items[i], dtype=np.float64)
                exact = product / np.sqrt(query_squares[rows[q]] * item_squares[i])  # exactly 1 for equal vectors
                query, item, score = np.append(query, q), np.append(item, i), np.append(score, exact)
                if len(query) > 2 * k * len(rows):
                    best = _first_of_each(query, item, score, most)
                    query, item, score = query[best], item[best], score[best]
                    last = np.flatnonzero(np.diff(query, append=-1))
                    full = np.diff(last, prepend=-1) == most[query[last]]
                    floor[query[last[full]]] = score[last[full]] - slack
        best = _first_of_each(query, item, score, most)
        found.append((rows[query[best]], item[best], score[best]))
    query, item, score = map(np.concatenate, zip(*found, strict=True))
    return query, item, score


def _score(q_numbers: np.ndarray, exclude: np.ndarray, queries: np.ndarray,
           i_numbers: np.ndarray, tconst: np.ndarray, items: np.ndarray, least: np.ndarray | None = None) -> pd.DataFrame:
    """Best items of each query in one block; vectors without a direction neither find nor are found."""
    with np.errstate(invalid="ignore", over="ignore"):
        asked, there = (np.flatnonzero((length > 0) & np.isfinite(length)) for length in (_lengths(queries), _lengths(items)))
    if not len(asked) or not len(there):
        return _no_candidates()
    names = pd.Series(tconst[there], dtype=object).fillna("").to_numpy()
    order = np.lexsort((i_numbers[there, 0], pd.factorize(names, sort=True)[0]))
    there, names = there[order], names[order]
    seeds = pd.Series(exclude[asked], dtype=object)
    wanted = seeds.fillna("").to_numpy()
    hidden = np.stack([np.searchsorted(names, wanted, side) for side in ("left", "right")], axis=1)
    hidden[seeds.isna()] = 0
    query, item, score = best_pairs(
        queries[asked], q_numbers[asked, 1], hidden, items[there], None if least is None else least[asked])
    query, item = asked[query], there[item]
    return pd.DataFrame({"qid": q_numbers[query, 0], "k": q_numbers[query, 1], "id": i_numbers[item, 0],
                         "item": i_numbers[item, 1], "tconst": tconst[item], "similarity": score,
                         "score_key": np.round(score, SCORE_DECIMALS)})


def _read(batch: pa.RecordBatch | pa.Table, first: str, second: str, name: str, vector: str
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's two number columns, names and vectors as arrays."""
    numbers = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in (first, second)], axis=1)
    vectors = batch[vector].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return numbers, batch[name].to_numpy(zero_copy_only=False), vectors


def _pack(columns: tuple[str, str, str, str]):
    """Rows of one block packed into one row per batch."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, sub = batch["cell"].to_numpy(), batch["sub"].to_numpy()
            order = np.lexsort((sub, cell))
            cuts = np.flatnonzero(np.diff(cell[order], prepend=-1) | np.diff(sub[order], prepend=-1))
            ends = np.append(cuts[1:], len(order))
            numbers, _, vectors = _read(batch, *columns)
            numbers, vectors = numbers[order], vectors[order]
            yield pa.RecordBatch.from_pydict({
                **{c: batch[c].take(pa.array(order[cuts])) for c in ("cell", "sub", "copies")},
                "numbers": pa.array([numbers[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
                "names": pa.ListArray.from_arrays(
                    pa.array(np.append(cuts, len(order)), pa.int32()), batch[columns[2]].take(pa.array(order))),
                "vectors": pa.array([vectors[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())})
    return pack


def _unpack(rows: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = np.frombuffer(b"".join(rows["numbers"]), np.int64).reshape(-1, 2)
    vectors = np.frombuffer(b"".join(rows["vectors"]), kind).reshape(len(numbers), -1)
    return numbers, np.concatenate(rows["names"].to_numpy()), vectors


def _number_kind(df: DataFrame, column: str) -> str:
    return {"float": "f4", "double": "f8"}[df.schema[column].dataType.elementType.simpleString()]


QUERY_COLUMNS, ITEM_COLUMNS = ("qid", "k", "exclude", "qvec"), ("id", "item", "tconst", "vec")


def _grid_candidates(queries: DataFrame, items: DataFrame, max_block_queries: int | None,
                     max_block_items: int | None) -> DataFrame:
    """Each query's best items per block of items."""
    spark = queries.sparkSession
    sizes = items.groupBy("cell").agg(F.count("*").alias("items")).join(
        queries.groupBy("cell").agg(F.count("*").alias("queries")), "cell").collect()  # one row per cell
    if not sizes:
        return spark.createDataFrame([], CANDIDATES)
    # Square blocks copy the least for a given number of tasks.
    pairs = sum(r["items"] * r["queries"] for r in sizes)
    side = math.sqrt(max(TASK_PAIRS, pairs / spark.sparkContext.defaultParallelism / 3))
    side = max(1, min(side, BLOCK_NUMBERS / max(1, items.select(F.size("vec")).first()[0])))
    rows = [(r["cell"], math.ceil(r["queries"] / (max_block_queries or side)), math.ceil(r["items"] / (max_block_items or side)))
            for r in sizes]
    blocks = F.broadcast(spark.createDataFrame(rows, "cell int, query_blocks int, item_blocks int"))
    # Blocks are dealt by hash; more partitions than blocks keep two large ones from sharing a task.
    partitions = 4 * sum(q * i for _, q, i in rows)
    keys = ["cell", "query_block", "item_block"]

    def copied(df: DataFrame, columns: tuple[str, str, str, str], own: str, other: str) -> DataFrame:
        placed = df.join(blocks, "cell").select(
            F.col("cell").cast("int").alias("cell"), F.pmod(F.xxhash64(columns[0]), own).cast("int").alias("sub"),
            F.col(f"{other}s").alias("copies"), *columns)
        return placed.mapInArrow(_pack(columns), PACKED).select(
            "cell", F.col("sub").alias(own[:-1]), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias(other),
            "numbers", "names", "vectors").repartition(partitions, *keys)

    kinds = _number_kind(queries, "qvec"), _number_kind(items, "vec")

    def score(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        if q.empty or it.empty:
            return _no_candidates()
        return _score(*_unpack(q, kinds[0]), *_unpack(it, kinds[1]))

    return copied(queries, QUERY_COLUMNS, "query_blocks", "item_block").groupBy(*keys).cogroup(
        copied(items, ITEM_COLUMNS, "item_blocks", "query_block").groupBy(*keys)).applyInPandas(score, CANDIDATES)


def _packed(df: DataFrame, columns: tuple[str, str, str, str], size: int | None = None) -> DataFrame:
    """Rows packed ``size`` to a row, or all of a task in one."""
    pack = _pack(columns)

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if size:
            yield from pack(batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size))
        elif rows := [batch for batch in batches if batch.num_rows]:
            yield from pack(pa.Table.from_batches(rows).combine_chunks().to_batches())
    nothing = [F.lit(n).cast("int").alias(c) for n, c in ((0, "cell"), (0, "sub"), (1, "copies"))]
    return df.select(*nothing, *columns).mapInArrow(packs, PACKED).select("numbers", "names", "vectors")


def _best_so_far(best: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The first rows of each query, up to its limit, of those kept and those just found."""
    rows = found if best.empty else pd.concat([best, found], ignore_index=True)
    rows = rows.sort_values(["qid", "score_key", "tconst", "id"], ascending=[True, False, True, True], na_position="first")
    rows["rank"] = (rows.groupby("qid").cumcount() + 1).astype(np.int32)
    return rows[rows["rank"] <= rows["k"]]


def _least_needed(best: pd.DataFrame, qids: np.ndarray) -> np.ndarray:
    """Per query, the cosine below which no item can enter its list any more."""
    lists = best.groupby("qid").agg(n=("k", "size"), k=("k", "max"), least=("similarity", "min"))
    return lists["least"].where(lists["n"] >= lists["k"]).reindex(qids).fillna(-2.0).to_numpy(float)


def _streamed_candidates(queries: DataFrame, items: DataFrame, asked: int, max_task_queries: int | None,
                         max_task_items: int | None) -> DataFrame:
    """Each query's best items among those that one task reads; ``rank`` is final if that is all of them."""
    spark = queries.sparkSession
    kinds = _number_kind(queries, "qvec"), _number_kind(items, "vec")
    packs = materialize(_packed(items, ITEM_COLUMNS, PACKED_ITEMS), "packed_items")
    parts = math.ceil(packs.count() * PACKED_ITEMS / (max_task_items or TASK_ITEMS)) or 1
    tasks = max(math.ceil(3 * spark.sparkContext.defaultParallelism / parts), math.ceil(asked / (max_task_queries or TASK_QUERIES)))
    rows_before = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    packs = packs.coalesce(parts).withColumn("first", rows_before == 0)
    asking = _packed(queries.repartition(tasks, "qid"), QUERY_COLUMNS)
    # The queries of a task go to Python once, beside the first items.
    pairs = packs.hint("shuffle_replicate_nl").crossJoin(asking.select(*[F.col(c).alias(f"q_{c}") for c in asking.columns])).select(
        "numbers", "names", "vectors", *[F.when(F.col("first"), F.col(f"q_{c}")).alias(f"q_{c}") for c in asking.columns])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, best, block, held = None, _no_candidates(), [], 0
        for batch in _with_end(batches):
            if batch is not None:
                rows = batch.to_pandas()
                if mine is None and len(rows):
                    mine = _unpack(rows[:1][[f"q_{c}" for c in ("numbers", "names", "vectors")]].rename(
                        columns=lambda c: c[2:]), kinds[0])
                block.append(rows[["numbers", "names", "vectors"]])
                held += sum(map(len, rows["vectors"])) // np.dtype(kinds[1]).itemsize
            if held and (batch is None or held >= BLOCK_NUMBERS):
                least = None if best.empty else _least_needed(best, mine[0][:, 0])
                best = _best_so_far(best, _score(*mine, *_unpack(pd.concat(block), kinds[1]), least))
                block, held = [], 0
        if len(best):
            yield from pa.Table.from_pandas(best, RANKED, preserve_index=False).to_batches(max_chunksize=100_000)
    ranked = pairs.mapInArrow(score, CANDIDATES + ", rank int")
    return ranked if parts == 1 else ranked.drop("rank")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _broadcast_candidates(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Each query's best items per part of the item table."""
    spark = queries.sparkSession
    rows = queries.select(*QUERY_COLUMNS).toArrow().combine_chunks().to_batches()
    if not rows or not rows[0].num_rows:
        return spark.createDataFrame([], CANDIDATES)
    asked = spark.sparkContext.broadcast(_read(rows[0], *QUERY_COLUMNS))

    def best(block: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found = _score(*asked.value, *map(np.concatenate, zip(*block, strict=True)))
        return pa.RecordBatch.from_pandas(found, ARROW_CANDIDATES, preserve_index=False)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            if batch.num_rows:
                block.append(_read(batch, *ITEM_COLUMNS))
            if sum(vectors.size for _, _, vectors in block) >= BLOCK_NUMBERS:
                yield best(block)
                block = []
        if block:
            yield best(block)
    return items.select(*ITEM_COLUMNS).repartition(spark.sparkContext.defaultParallelism).mapInArrow(score, CANDIDATES)


def blocked_cosine_topk(queries: DataFrame, items: DataFrame, payload: Sequence[str] = (),
                        max_block_queries: int | None = None, max_block_items: int | None = None,
                        single_cell: bool = False,
                        broadcast_limit: int = BROADCAST_QUERY_LIMIT) -> DataFrame:
    """Per query, its ``k`` most cosine-similar items among the items of the cells it probes.

    queries: qid bigint, cell int, qvec array<float>, k int, exclude string (an
    item tconst never returned for that query; may be null).
    items: id bigint, tconst string, cell int, vec array<float>, plus ``payload``
    columns carried to the output.
    Returns qid, rank, id, tconst, similarity and the payload; scores are
    computed in double precision, zero-norm vectors give no score, and ties
    are broken by tconst then id.

    For exact search (``single_cell``) a query set of at most
    ``broadcast_limit`` rows, counted first, is broadcast, so that items are
    read once; a larger set is dealt to tasks that read the items in turn.
    Approximate search goes through the block grid.  Blocks are sized by memory
    and the number of cores unless ``max_block_queries`` and
    ``max_block_items`` say otherwise.
    """
    ship_library(queries.sparkSession)
    numbered = items.where("vec is not null").withColumn(
        "item", F.monotonically_increasing_id() if payload else F.lit(0).cast("long"))
    if payload:  # written, so that the numbers stay the same for the join below
        numbered = materialize(numbered, "searched_items")
    queries = queries.where("qvec is not null").select(
        "qid", "cell", "qvec", F.col("k").cast("int").alias("k"), F.col("exclude").cast("string").alias("exclude"))
    asked = queries.count() if single_cell else 0
    if single_cell and broadcast_limit and asked <= broadcast_limit:
        candidates = _broadcast_candidates(queries, numbered)
    elif single_cell:
        candidates = _streamed_candidates(queries, numbered, asked, max_block_queries, max_block_items)
    else:
        candidates = _grid_candidates(queries, numbered, max_block_queries, max_block_items)

    if "rank" not in candidates.columns:
        w = Window.partitionBy("qid").orderBy(F.desc("score_key"), F.asc("tconst"), F.asc("id"))
        # The literal bound lets Spark cut each query's rows before the shuffle;
        # the per-query limit is applied after.
        candidates = candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(
            F.col("rank") <= MAX_K).where(F.col("rank") <= F.col("k"))
    ranked = candidates
    if payload:
        ranked = ranked.join(numbered.select("item", *payload), "item")
    return ranked.select("qid", "rank", "id", "tconst", "similarity", *payload)
