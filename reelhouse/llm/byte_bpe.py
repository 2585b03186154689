"""Byte-level BPE encoding and decoding of whole texts.

Each text is split into pre-tokens, and every pre-token is encoded on its own
by a two-tier lookup:

1. a minimal perfect hash over the vocabulary finds pre-tokens that are
   vocabulary entries themselves (one slot per entry, checked by comparing the
   bytes), which settles most of a text without any merging;
2. the rest are merged from single bytes: the bytes form a linked list, and a
   heap yields the adjacent pair of lowest rank until no pair is an entry.

Encoded ids are kept packed, as little-endian unsigned 32-bit integers in one
binary column: the form training-data loaders read, a quarter of the size of a
boxed array, and hashable as it is.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import ship_library

# Splits text into contractions, words, numbers, punctuation and white space,
# each with at most one leading blank: the rule the vocabulary was made with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Bytes, about, that a Python worker spends on remembered words and their ids in
# each of two generations, and the longest word that it remembers.  These bound
# its memory, not what is encoded.
REMEMBERED_BYTES = 24_000_000
LONGEST_REMEMBERED = 64
# What remembering a word takes besides its characters and ids.
_OVERHEAD = 190

# A blank beside other white space: there a pre-token need not begin.
_WIDE_SPACE = re.compile(r" \s|\s ")


def _slot_hash(key_hash: np.ndarray, seed) -> np.ndarray:
    """Mix a 64-bit key hash with a displacement seed."""
    h = key_hash ^ (np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Vocabulary:
    """A ranked byte vocabulary behind a minimal perfect hash.

    ``tokens[rank]`` is the byte string of a rank.  Keys are dealt into
    buckets; each bucket stores the seed that sends its keys to free slots,
    largest buckets first, and a bucket with one key stores its slot itself.
    There are exactly as many slots as entries.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        n = len(tokens)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(t) for t in tokens), np.uint64, n)
        self.buckets = max(1, n // 4)
        self.seeds = np.zeros(self.buckets, np.int64)
        self.slots = np.full(n, -1, np.int64)
        of_bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(of_bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(of_bucket[order])) + 1) if n else []
        singles = []
        for keys in sorted(groups, key=len, reverse=True):
            if len(keys) == 1:
                singles.append(keys[0])
                continue
            first = 1
            while True:  # try seeds a block at a time
                tried = np.arange(first, first + 64)
                at = (_slot_hash(hashes[keys], tried[:, None]) % np.uint64(n)).astype(np.int64)
                row = np.sort(at, axis=1)
                fits = (self.slots[at] < 0).all(axis=1) & (row[:, 1:] != row[:, :-1]).all(axis=1)
                if fits.any():
                    break
                first += 64
            seed = first + int(fits.argmax())
            self.slots[at[fits.argmax()]] = keys
            self.seeds[of_bucket[keys[0]]] = seed
        for key, slot in zip(singles, np.flatnonzero(self.slots < 0).tolist(), strict=True):
            self.slots[slot] = key
            self.seeds[of_bucket[key]] = -slot - 1

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The rank of each word that is an entry, -1 for the others."""
        if not words or not self.tokens:
            return np.full(len(words), -1, np.int64)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
        seeds = self.seeds[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        by_seed = (_slot_hash(hashes, seeds) % np.uint64(len(self.tokens))).astype(np.int64)
        found = self.slots[np.where(seeds < 0, -seeds - 1, by_seed)]
        same = np.fromiter((self.tokens[r] == w for r, w in zip(found.tolist(), words, strict=True)),
                           bool, len(words))
        return np.where(same, found, -1)


def merge_bytes(word: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """Encode one word by repeatedly joining the adjacent pair of lowest rank, leftmost first."""
    n = len(word)
    after = list(range(1, n + 2))  # after[i]: where the piece that begins at byte i ends
    before = list(range(-1, n))
    alive = [True] * n
    heap = []
    for i in range(n - 1):
        rank = rank_of.get(word[i:i + 2])
        if rank is not None:
            heap.append((rank, i, i + 2))
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = after[i] if alive[i] else n
        if j >= n or after[j] != end:
            continue  # one of the two pieces has been joined to another since
        alive[j] = False
        after[i] = end
        if end < n:
            before[end] = i
            rank = rank_of.get(word[i:after[end]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, after[end]))
        left = before[i]
        if left >= 0:
            rank = rank_of.get(word[left:end])
            if rank is not None:
                heapq.heappush(heap, (rank, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(rank_of[word[i:after[i]]])
        i = after[i]
    return ids


class Encoder:
    """Encodes texts with one vocabulary.

    A text is cut at every single blank between two other characters, where a
    pre-token always begins, and the ids of recent short cuttings are remembered
    in two generations of bounded size, so frequent words stay known.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.rank_of = {t: i for i, t in enumerate(vocabulary.tokens)}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _remember(self, word: str, ids: bytes) -> None:
        if len(word) <= LONGEST_REMEMBERED and word not in self.known:
            self.held += _OVERHEAD + len(word) + len(ids)
            if self.held > REMEMBERED_BYTES:
                self.known, self.older, self.held = {}, self.known, 0
            self.known[word] = ids

    def _ids(self, cuttings: set[str]) -> dict[str, bytes]:
        """The ids of each cutting."""
        found, parts_of = {}, {}
        for cutting in cuttings:
            ids = self.known.get(cutting)
            if ids is None and (ids := self.older.get(cutting)) is not None:
                self._remember(cutting, ids)
            if ids is None:
                parts_of[cutting] = self.split(cutting)
            else:
                found[cutting] = ids
        words = {w: self.known.get(w) or self.older.get(w) or b"" for parts in parts_of.values() for w in parts}
        new = [w for w, ids in words.items() if not ids]
        raw = [w.encode("utf-8") for w in new]
        for word, data, rank in zip(new, raw, self.vocabulary.ranks(raw).tolist(), strict=True):
            ids = [rank] if rank >= 0 else merge_bytes(data, self.rank_of)
            words[word] = struct.pack(f"<{len(ids)}I", *ids)
            self._remember(word, words[word])
        for cutting, parts in parts_of.items():
            found[cutting] = b"".join([words[w] for w in parts])
            self._remember(cutting, found[cutting])
        return found

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; none for a null or empty text."""
        if not text:
            return b""
        if _WIDE_SPACE.search(text):
            cuttings = self.split(text)
        else:
            first, *rest = text.split(" ")
            cuttings = [first, *[" " + part for part in rest]]
        return b"".join(map(self._ids(set(cuttings)).__getitem__, cuttings))


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """Read a rank file (base64 token and rank per line) from the driver's disk or shared storage."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as lines:
            pairs = [line.split() for line in lines if line.strip()]
    else:
        pairs = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def default_vocabulary_path() -> str:
    """The 50k byte vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(spark: SparkSession, text: Column | str, vocabulary_path: str | None = None) -> Column:
    """A column of packed token ids for a text column; null and empty texts give no ids.

    The vocabulary and its hash are built once and broadcast: their size is
    that of the vocabulary file and does not grow with the texts.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(
        Vocabulary(read_vocabulary(spark, vocabulary_path or default_vocabulary_path())))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ids: Column | str, vocabulary_path: str | None = None) -> Column:
    """A binary column of the bytes that packed token ids stand for."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(
        read_vocabulary(spark, vocabulary_path or default_vocabulary_path()))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = shared.value.__getitem__
        for packed in batches:
            yield pd.Series([b"".join(map(piece, np.frombuffer(p or b"", "<u4").tolist()))
                             for p in packed], dtype=object)

    return decode(ids)


def tokenize(df: DataFrame, text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` to a table with a text column.

    All rows stay, in any order; null and empty texts get no ids and a count of
    0; existing columns called ``token_ids`` or ``n_tokens`` are replaced.
    """
    ids = encoded(df.sparkSession, F.col(text_col), vocabulary_path)
    return df.withColumn("token_ids", ids).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both, to audit a tokenized corpus.

    One row per document: its id, the number of tokens, the SHA-256 of the
    packed ids and the SHA-256 of the decoded bytes (which equals that of the
    text).
    """
    tokens = tokenize(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return tokens.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded(spark, "token_ids"), 256).alias("decoded_sha256"))
