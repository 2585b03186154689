"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Documents are read as overlapping passages.  A randomised singular value
decomposition of their TF-IDF matrix, over the words that the benchmark uses,
gives every word a place in a low-dimensional latent space.  Passages whose
latent vector lies near that of a benchmark passage are candidates.  Rare words
weigh little in the latent space, so windows of an item's own length are
compared with it word by word too, which finds short items.  A candidate is a
leak if the item's words occur there in order (longest common
subsequence) and so do those of its last part, which holds the answer.  That
finds paraphrases with replaced or added words as well as exact copies.

Three passes over the texts (word counts, decomposition, search) run where
the texts lie.  Only sums per benchmark word leave the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

# Words per passage and between the beginnings of two passages.
PASSAGE, STEP = 24, 8
# Latent dimensions, and further random directions that steady the decomposition.
LATENT, EXTRA = 96, 8
# Least cosine between a passage and a benchmark passage: that of their latent
# vectors, scaled by how much of the passage's weight lies on benchmark words.
LEAST_COSINE = 0.4
# Share of an item's words, and of its last quarter, that must occur in order.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.5
# Benchmark items searched for in one go; more are taken in further blocks.
BLOCK_ITEMS = 10_000

# Passages of a text that are compared at once, and characters that are split into words at once.
SECTION, PIECE = 1024, 1_000_000

NONE = np.zeros(0), np.zeros(0, np.int64)

_words = re.compile(r"\w+").findall
_gap = re.compile(r"\W").search


def common_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one machine word step per element of ``b``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        both = row & places.get(x, 0)
        row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


@dataclass
class Benchmark:
    """The items of one block, their vocabulary and (once counted) the words' weights."""

    ids: list
    items: list[list[str]]
    number: dict[str, int]
    weight: np.ndarray | None = None  # inverse document frequency per word, the last for all other words
    latent: np.ndarray | None = None  # latent place per word

    def numbers(self, text: str | None) -> np.ndarray:
        """The benchmark's number for each word of a text; the last number stands for all other words."""
        low, at, found = (text or "").lower(), 0, [np.zeros(0, np.int32)]
        while at < len(low):
            gap = _gap(low, at + PIECE)
            words = _words(low, at, at := gap.start() if gap else len(low))
            found.append(np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int32, len(words)))
        return np.concatenate(found)


def _passages(n: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, max(1, n - PASSAGE + step), step)
    return starts, np.minimum(starts + PASSAGE, n)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[ends] - total[starts]


def _own_windows(numbers: np.ndarray, item: tuple[np.ndarray, np.ndarray], shared: np.ndarray,
                 total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosine and beginning of the windows of an item's length that share its words; the best of every few.

    ``item`` holds its distinct words and their counts, ``shared`` what each word
    adds to the product, and ``total`` the running sum of the text's squared
    weights.  Repeated words can only raise the cosine; that of an exact copy is 1.
    """
    words, times = item
    sums = np.concatenate(([0.0], np.cumsum(shared[numbers])))
    size = min(times.sum(), len(numbers))
    norms = np.sqrt(np.maximum(total[size:] - total[:-size], 1e-12) * max((shared[words] * times).sum(), 1e-12))
    cosines = np.minimum((sums[size:] - sums[:-size]) / norms, 1.0)
    blocks = np.zeros(-(-len(cosines) // STEP) * STEP)
    blocks[:len(cosines)] = cosines
    blocks = blocks.reshape(-1, STEP)
    best = blocks.argmax(axis=1) + np.arange(len(blocks)) * STEP
    best = best[cosines[best] >= LEAST_COSINE]
    return cosines[best], best


def _item_numbers(benchmark: Benchmark) -> list[np.ndarray]:
    return [np.array([benchmark.number[w] for w in words], np.int32) for words in benchmark.items]


def _read_words(benchmark: Benchmark):
    """The word numbers of every text that holds enough words of an item, in any order, to be worth a search.

    A last row per task counts the documents by word, and all of them.
    """
    items = _item_numbers(benchmark)
    sizes = np.array([len(item) for item in items])
    every, firsts = np.concatenate(items), np.cumsum(sizes) - sizes

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, there = np.zeros(len(benchmark.number) + 1, np.int64), np.zeros(len(benchmark.number) + 1, bool)
        for batch in batches:
            kept = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                numbers = benchmark.numbers(text)
                there[numbers] = True
                there[-1] = False
                counts += there
                if (np.add.reduceat(there[every], firsts, dtype=np.int64) >= LEAST_COMMON * sizes).any():
                    kept.append((row, numbers.tobytes()))
                there[:] = False
            counts[-1] += len(batch)
            yield pd.DataFrame(kept, columns=["row", "words"]).assign(documents=None)
        yield pd.DataFrame({"row": [None], "words": [None], "documents": [counts]})
    return read


def _sketch_matrix(benchmark: Benchmark, directions: np.ndarray):
    """A'A times random directions, for the matrix A of this task's passages by benchmark words."""
    weighted = directions * benchmark.weight[:-1, None]

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(weighted)
        for batch in batches:
            for words in batch["words"]:
                numbers = np.frombuffer(words, np.int32)
                at = np.flatnonzero(numbers < len(weighted))
                if len(at):
                    passage = at // PASSAGE  # without overlap: each word counts once
                    inner = numbers[at]
                    first = np.flatnonzero(np.diff(passage, prepend=-1))
                    sums = np.add.reduceat(weighted[inner], first, axis=0)
                    size = np.diff(np.append(first, len(at)))
                    order = np.argsort(inner, kind="stable")
                    word = np.flatnonzero(np.diff(inner[order], prepend=-1))
                    rows = sums[np.repeat(np.arange(len(first)), size)[order]]
                    total[inner[order[word]]] += np.add.reduceat(rows, word, axis=0)
        total *= benchmark.weight[:-1, None]
        out = pd.DataFrame(total, columns=[f"y{i}" for i in range(total.shape[1])])
        out.insert(0, "word", np.arange(len(total)))
        yield out
    return sketch


def _latent_words(texts: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """Latent place of every benchmark word: the leading right singular vectors of the passage matrix."""
    n = len(benchmark.number)
    directions = np.linalg.qr(np.random.default_rng(7).normal(size=(n, min(n, LATENT + EXTRA))))[0]
    columns = [f"y{i}" for i in range(directions.shape[1])]
    rows = texts.mapInPandas(
        _sketch_matrix(benchmark, directions), ", ".join(["word int", *[f"{c} double" for c in columns]])).groupBy(
        "word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("word")
    if not len(rows):
        return np.zeros((n, 1))
    image = rows[columns].to_numpy()
    # Single-pass reconstruction of A'A from its image of the random directions.
    core = directions.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > values.max(initial=0) * 1e-9
    left, size, _ = np.linalg.svd(image @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return left[:, :LATENT]


def _search(benchmark: Benchmark):
    """Leaks of the block's items in each text."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.vstack([benchmark.latent * benchmark.weight[:-1, None], np.zeros(benchmark.latent.shape[1])])
        squares = benchmark.weight ** 2
        wanted, owner = [], []
        items = _item_numbers(benchmark)
        for i, numbers in enumerate(items):
            starts, ends = _passages(len(numbers), STEP)
            wanted.append(_sums(places[numbers], starts, ends))
            owner += [i] * len(starts)
        short = {}
        for i, item in enumerate(items):
            if len(item) < PASSAGE + STEP:
                distinct, times = np.unique(item, return_counts=True)
                shared = np.zeros(len(squares))
                shared[distinct] = squares[distinct] * times
                short[i] = (distinct, times), shared
        wanted, owner = np.vstack(wanted), np.array(owner)
        wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)
        inside = np.append(np.ones(len(places) - 1), 0.0)
        there = np.zeros(len(places), bool)
        sizes = np.array([len(item) for item in items])
        every, firsts = np.concatenate(items), np.cumsum(sizes) - sizes

        def holds(region: np.ndarray, item: np.ndarray) -> bool:
            """Whether enough of an item's words occur in a region, in any order."""
            there[region] = True
            enough = np.count_nonzero(there[item]) >= LEAST_COMMON * len(item)
            there[region] = False
            return enough

        for batch in batches:
            found = []
            for row, words in zip(batch["row"], batch["words"], strict=True):
                numbers = np.frombuffer(words, np.int32)
                there[numbers] = True
                able = np.add.reduceat(there[every], firsts, dtype=np.int64) >= LEAST_COMMON * sizes
                there[numbers] = False
                total = np.concatenate(([0.0], np.cumsum(squares[numbers])))
                columns = np.flatnonzero(able[owner])
                starts, ends = _passages(len(numbers), STEP)
                weight = _sums(squares[numbers], starts, ends)
                known = _sums((squares * inside)[numbers], starts, ends)
                # A passage's cosine is at most the root of its share of benchmark words.
                likely = np.flatnonzero(known >= LEAST_COSINE ** 2 * np.maximum(weight, 1e-12))
                passage, column, cosine = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
                for part in np.split(likely, np.flatnonzero(np.diff(likely // SECTION)) + 1) if len(likely) else []:
                    low = starts[part[0]]
                    vectors = _sums(places[numbers[low:ends[part[-1]]]], starts[part] - low, ends[part] - low)
                    share = np.sqrt(known[part] / weight[part])
                    vectors *= (share / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12))[:, None]
                    near = vectors @ wanted[columns].T
                    at, to = np.nonzero(near >= LEAST_COSINE)
                    passage.append(part[at])
                    column.append(to)
                    cosine.append(near[at, to])
                passage, column, cosine = map(np.concatenate, (passage, column, cosine))
                for i in np.flatnonzero(able).tolist():
                    item = items[i]
                    answer = item[-max(1, len(item) // 4):].tolist()
                    at = np.flatnonzero(owner[columns[column]] == i)
                    # The copy of a long item holds a whole passage; a short one needs windows of its own length.
                    own, own_begins = _own_windows(numbers, *short[i], total) if i in short else NONE
                    cosines = np.concatenate((cosine[at], own))
                    begins = np.concatenate((starts[passage[at]], own_begins))
                    for best in np.lexsort((begins, cosines))[::-1]:
                        start = int(begins[best])
                        region = numbers[max(0, start - len(item)):start + PASSAGE + len(item)]
                        if not holds(region, item):
                            continue
                        region = region.tolist()
                        common = common_length(item.tolist(), region) / len(item)
                        last = common_length(answer, region) / len(answer)
                        if common >= LEAST_COMMON and last >= LEAST_ANSWER:
                            found.append((row, benchmark.ids[i], float(cosines[best]), common, last, start))
                            break
            yield pd.DataFrame(found, columns=["row", "item_id", "cosine", "common", "answer", "word"])
    return search


def _blocks(items: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size; items without words match nothing."""
    count = items.count()
    blocks = -(-count // BLOCK_ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            "item_id", "text").distinct().orderBy("item_id", "text").collect()
        split = [(r.item_id, words) for r in rows if (words := _words((r.text or "").lower()))]
        if split:
            ids, words = map(list, zip(*split, strict=True))
            yield Benchmark(ids, words, {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))})


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that occurs in it.

    ``documents`` holds ``doc_id`` and ``text``, ``benchmark`` holds ``item_id``
    and ``text``.  Returns per pair the cosine of the best passages or windows, the shares
    of the item's words and of its answer's that occur in order, and the word
    where the passage begins.  Null and empty texts on either side match
    nothing; without items or documents the result is empty.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(F.struct("doc_id").alias("row"), "text")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    row = f"row {texts.schema['row'].dataType.simpleString()}"
    schema = f"{row}, item_id {kind}, cosine double, common double, answer double, word long"
    leaks = documents.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        read = materialize(texts.mapInPandas(
            _read_words(block), f"{row}, words binary, documents array<long>"), "benchmark_words")
        counts = read.select(F.posexplode("documents").alias("word", "n")).groupBy("word").agg(
            F.sum("n").alias("documents")).toPandas().set_index("word")["documents"]
        found = counts.reindex(range(len(block.number) + 1), fill_value=0).to_numpy(float)
        # Words outside the benchmark weigh as much as its median word.
        block.weight = np.log((found[-1] + 2) / (found + 1))
        block.weight[-1] = np.median(block.weight[:-1])
        words = read.where("words is not null").select("row", "words")
        block.latent = _latent_words(words.select("words"), block)
        leaks = leaks.unionByName(words.mapInPandas(_search(block), schema))
    return leaks.select("row.doc_id", "item_id", "cosine", "common", "answer", "word")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all other rows and columns stay as they are.

    Rows are told apart by their texts, so an id may be missing or repeated.
    """
    key = F.xxhash64("text")
    found = materialize(find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark).select(
        F.col("doc_id").alias("key")).distinct(), "leaks")
    return documents.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), key).alias("key")).join(
        found, "key", "left_anti").select("row.*")


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
