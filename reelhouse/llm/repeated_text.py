"""Removal of long strings that occur more than once in a corpus, by prefix-free parsing.

Texts are parsed into short phrases at rolling-hash triggers
(:mod:`reelhouse.llm.phrases`); neighbouring phrases overlap so far that every
string of the judged length lies whole in exactly one phrase.  Repetitive text
then collapses into a dictionary of distinct phrases with counts:

* a phrase that occurs again, whole, is repeated text from end to end;
* a phrase whose trigger occurs nowhere else, nor twice inside it, shares nothing;
* only phrases that share a trigger but differ are compared string by string:
  the strings that start in them are put in order and equal neighbours found.

Phrases are ordered by their triggers first and their strings second.  This
gives the corpus order as far as it is needed, without a suffix array of the
whole corpus in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.phrases import phrases, string_hashes
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

# Length in bytes from which a repeated string is removed.
REPEATED_BYTES = 200
# Occurrences of one trigger up to which its phrases are compared inside one
# task; their strings take about 200 MB there.  The strings of a trigger that
# occurs more often are counted across tasks, one row each.
SHARED_TRIGGER_ROWS = 50_000
# Bytes that a task parses or compares at once, unless one text is longer.
CHUNK_BYTES = 1_000_000

# The bytes of one character in UTF-8 (or a run of ASCII), or else any single byte.
_WHOLE_CHARACTER = (
    r"(?s)([\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|.")

_PHRASE = "doc_id {id}, version int, start int, count int, trigger long, content long, inner boolean"


def _chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Successive row ranges that hold about ``limit`` bytes each."""
    first, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > limit:
            yield slice(first, i)
            first, held = i, 0
        held += n
    if first < len(sizes):
        yield slice(first, len(sizes))


def _parse(size: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["data"].map(len).to_numpy(np.int64)
            for rows in _chunks(sizes, CHUNK_BYTES):
                part, ends = batch.iloc[rows], np.cumsum(sizes[rows])
                data = np.frombuffer(b"".join(part["data"]), np.uint8)
                text, start, count, trigger, content, inner = phrases(data, ends, size)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[text], "version": part["version"].to_numpy()[text],
                    "start": (start - (ends - sizes[rows])[text]).astype(np.int32),
                    "count": count.astype(np.int32),
                    "trigger": trigger.view(np.int64), "content": content.view(np.int64),
                    "inner": inner})
    return parse


def _cut_pieces(size: int):
    """The bytes of the listed phrases of each text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, version, p["start"], p["count"], p["trigger"], p["seen"], p["occurs"],
                     data[p["start"]:p["start"] + p["count"] + size - 1])
                    for doc, version, data, found in zip(
                        batch["doc_id"], batch["version"], batch["data"], batch["found"], strict=True)
                    for p in found]
            yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "count", "trigger", "seen",
                                              "occurs", "piece"])
    return cut


def _strings(part: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, phrase number and offset of every string that starts in the given phrases."""
    lengths = part["count"].to_numpy(np.int64)
    data = np.frombuffer(b"".join(part["piece"]), np.uint8)
    whole = string_hashes(data, (size,))[0]
    begins = np.cumsum(lengths + size - 1) - (lengths + size - 1)
    phrase = np.repeat(np.arange(len(part)), lengths)
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return whole[begins[phrase] + offset], phrase, offset


def _spans(part: pd.DataFrame, phrase: np.ndarray, offset: np.ndarray, size: int) -> pd.DataFrame:
    """Runs of repeated strings as byte spans of their texts."""
    if not len(phrase):
        return pd.DataFrame({"doc_id": part["doc_id"][:0], "version": part["version"][:0],
                             "begin": np.zeros(0, np.int32), "end": np.zeros(0, np.int32)})
    new = np.ones(len(phrase), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (offset[1:] != offset[:-1] + 1)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(phrase)) - 1
    at = part["start"].to_numpy()[phrase[first]]
    return pd.DataFrame({
        "doc_id": part["doc_id"].to_numpy()[phrase[first]], "version": part["version"].to_numpy()[phrase[first]],
        "begin": (at + offset[first]).astype(np.int32), "end": (at + offset[last] + size).astype(np.int32)})


def _with_end(batches):
    yield from batches
    yield None


def _compare(size: int):
    """Repeated strings among phrases sorted by trigger; a trigger's phrases stay together."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in _with_end(batches):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch])
            if rows is None or not len(rows):
                continue
            held = None
            if batch is not None:  # the last trigger may go on in the next batch
                last = (rows["trigger"] == rows["trigger"].iloc[-1]).to_numpy()
                held, rows = rows[last], rows[~last]
            triggers = rows["trigger"].to_numpy()
            edges = np.flatnonzero(np.diff(triggers)) + 1
            groups = np.split(np.arange(len(rows)), edges) if len(rows) else []
            sizes = np.array([len(g) * 2 * size for g in groups])
            for some in _chunks(sizes, CHUNK_BYTES):
                part = rows.iloc[groups[some][0][0]:groups[some][-1][-1] + 1]
                hashes, phrase, offset = _strings(part, size)
                order = np.argsort(hashes, kind="stable")
                ordered = hashes[order]
                equal = ordered[1:] == ordered[:-1]
                again = np.zeros(len(hashes), bool)
                again[order[1:]] |= equal
                again[order[:-1]] |= equal
                again &= part["occurs"].to_numpy()[phrase] == 1
                yield _spans(part, phrase[again], offset[again], size)
    return compare


def _list_strings(size: int):
    """One row for every string that starts in a phrase."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _chunks(batch["count"].to_numpy() + size, CHUNK_BYTES):
                part = batch.iloc[rows]
                hashes, phrase, offset = _strings(part, size)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[phrase], "version": part["version"].to_numpy()[phrase],
                    "begin": (part["start"].to_numpy()[phrase] + offset).astype(np.int32),
                    "string": hashes.view(np.int64), "occurs": part["occurs"].to_numpy()[phrase]})
    return strings


def repeated_spans(texts: DataFrame, size: int = REPEATED_BYTES) -> DataFrame:
    """Byte spans covered by a string of ``size`` bytes that also starts elsewhere.

    ``texts`` holds ``doc_id``, ``version`` (tells rows of one id apart) and
    ``data`` (binary, not null).  Returns ``doc_id, version, begin, end``; spans
    of one text may overlap.
    """
    ship_library(texts.sparkSession)
    kind = texts.schema["doc_id"].dataType.simpleString()
    span = f"doc_id {kind}, version int, begin int, end int"
    parsed = texts.mapInPandas(_parse(size), _PHRASE.format(id=kind))
    shared = parsed.groupBy("trigger").agg(
        F.count("*").alias("seen"), F.min("content").alias("low"), F.max("content").alias("high"),
        F.max("inner").alias("inner")).where("seen > 1 or inner")
    found = materialize(
        parsed.drop("inner").join(shared, "trigger").withColumn("alike", F.expr("low = high and seen > 1"))
        .drop("low", "high", "inner"), "shared_phrases")

    # The dictionary of phrases that share a trigger with another phrase.
    differing = found.where("not alike")
    dictionary = materialize(differing.groupBy("trigger", "content").agg(
        F.count("*").alias("occurs"), F.max("seen").alias("seen"),
        F.min(F.struct("doc_id", "version", "start", "count")).alias("at")), "phrase_dictionary")
    whole = found.where("alike").select("doc_id", "version", "start", "count").unionByName(
        differing.join(dictionary.where("occurs > 1").select("trigger", "content"), ["trigger", "content"])
        .select("doc_id", "version", "start", "count"))

    wanted = dictionary.groupBy("at.doc_id", "at.version").agg(F.collect_list(
        F.struct("at.start", "at.count", "trigger", "seen", F.least("occurs", F.lit(2)).alias("occurs"))).alias("found"))
    pieces = materialize(
        texts.alias("t").join(wanted.alias("w"), F.expr("t.doc_id <=> w.doc_id and t.version = w.version"))
        .select("t.doc_id", "t.version", "data", "found").dropDuplicates(["doc_id", "version"])
        .mapInPandas(_cut_pieces(size), f"doc_id {kind}, version int, start int, count int, trigger long, "
                                        "seen long, occurs long, piece binary"), "phrase_texts")
    compared = pieces.where(F.col("seen") <= SHARED_TRIGGER_ROWS).repartition("trigger").sortWithinPartitions(
        "trigger").mapInPandas(_compare(size), span)

    strings = pieces.where(F.col("seen") > SHARED_TRIGGER_ROWS).mapInPandas(
        _list_strings(size), f"doc_id {kind}, version int, begin int, string long, occurs long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.where("occurs = 1").join(again, "string").select(
        "doc_id", "version", "begin", (F.col("begin") + size).alias("end"))
    return whole.select(
        "doc_id", "version", F.col("start").alias("begin"), (F.col("start") + F.col("count") + size - 1).alias("end")
    ).unionByName(compared).unionByName(counted)


def _merged(spans) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [tuple(s) for s in out]


def _remove(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(data, spans, strict=True):
        merged = _merged(found) if found is not None else []
        edges = [0, *[e for span in merged for e in span], len(text)]
        rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)),
                     [{"begin": a, "end": b} for a, b in merged]))
    return pd.DataFrame(rows, columns=["kept", "removed"])


def without_repeats(documents: DataFrame, size: int = REPEATED_BYTES) -> DataFrame:
    """Add ``kept`` (the text's bytes without repeated strings) and ``removed`` (their spans).

    Every byte goes that lies in a string of ``size`` bytes which starts more
    than once in the corpus, in the same text or another; strings never run
    across texts.  All rows stay.  A null text counts as empty; an exact copy
    of a row repeats it like any other text; existing columns called ``kept``
    or ``removed`` are replaced.
    """
    keyed = documents.select(
        "doc_id", F.hash("text").alias("version"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"),
        F.struct(*[c for c in documents.columns if c not in ("kept", "removed", "text")]).alias("row"))
    spans = repeated_spans(keyed.select("doc_id", "version", "data"), size).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))  # equal rows find the same spans
    remove = F.pandas_udf(_remove, "kept binary, removed array<struct<begin:int,end:int>>")
    joined = keyed.alias("k").join(spans.alias("s"), F.expr("k.doc_id <=> s.doc_id and k.version = s.version"), "left")
    out = joined.select("row", "data", remove("data", "spans").alias("cut"))
    return out.select("row.*", F.col("data").cast("string").alias("text"), "cut.kept", "cut.removed")


def as_text(kept: str) -> Column:
    """A column of kept bytes as text; characters that a removed string cut in half are left out."""
    text = F.col(kept).cast("string")
    # One character per byte, so that a pattern can tell whole characters from parts.
    whole = F.regexp_replace(F.decode(kept, "ISO-8859-1"), _WHOLE_CHARACTER, "$1")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))


def dedupe_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur again are removed.

    One row per document: its size, the bytes removed, the number of separate
    removed spans and the SHA-256 of the rest.
    """
    cut = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["begin"])
    return cut.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
