"""Document fingerprints that tell how much two versions of a text have in common.

A fingerprint is an invertible Bloom lookup sketch.  A text is cut into
passages; each passage's digest is put into one cell of each of three small
tables, where digests are combined by XOR.  The difference of two fingerprints
then holds only the digests that the texts do not share.  Cells with a single
digest give it away, and taking it out of its other cells frees more
(peeling), until all differing digests are known.

If too many differ, the pair is tried again with larger sketches of the same
digests, until all are known.

Everything is a column expression, a window or an aggregate, so nothing leaves
the JVM, and the cells of a pair stay in one partition while they are peeled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize

# Tables of a sketch, and the cells of each in a fingerprint.  The second attempt takes a cell or two
# for each digest of both texts, and every further one GROWTH times as many.
TABLES, TABLE_CELLS, GROWTH = 3, 8, 4
# A passage is part of a line: at least 160 characters, on to the next blank, at most 320.
PASSAGE = r"[^\n]{160,319}?\s|[^\n]{1,320}"
# Texts shorter than this have few passages, so their words count too.
SHORT_TEXT = 500
# The low bits of a digest check the others, so that a combination of digests is not taken for one.
CHECK_BITS = 24
CHECK_MASK = (1 << CHECK_BITS) - 1
# Tables are peeled in turn; what is left after so many turns needs a larger sketch.
TURNS = 9
# What each text is compared with.
PAIRS = ("edited", "next")


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftright(digest, CHECK_BITS)).bitwiseAND(F.lit(CHECK_MASK))


def _place(digest: Column, table: int, size: Column) -> Column:
    """The cell of a digest in one table of ``size`` cells, a power of two."""
    return F.shiftright(F.xxhash64(digest), 20 * table).bitwiseAND(size - 1).cast("int")


def digests(text: Column) -> Column:
    """The distinct digests of a text's passages; none for an empty text."""
    words = F.when(F.length(text) < SHORT_TEXT, F.split(text, r"\s+")).otherwise(F.array().cast("array<string>"))
    pieces = F.filter(F.concat(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0)), words), lambda p: p != "")
    hashed = F.transform(pieces, lambda p: F.xxhash64(p).bitwiseAND(F.lit(~CHECK_MASK)))
    return F.array_distinct(F.transform(hashed, lambda h: h.bitwiseOR(_check(h))))


def sketches(digests: DataFrame, *keys: str) -> DataFrame:
    """The fingerprint cells of each set of digests, table by table: ``keys, cells``.

    ``digests`` holds one row for each ``digest`` of a set; sets without digests have no row here.
    """
    placed = digests.select(*keys, "digest", *[
        _place(F.col("digest"), table, F.lit(TABLE_CELLS)).alias(f"place_{table}") for table in range(TABLES)])
    return placed.groupBy(*keys).agg(F.array(*[
        F.coalesce(F.bit_xor(F.when(F.col(f"place_{table}") == own, F.col("digest"))), F.lit(0).cast("long"))
        for table in range(TABLES) for own in range(TABLE_CELLS)]).alias("cells"))


def count_differing(cells: DataFrame) -> DataFrame:
    """How many digests the difference of two sketches holds: ``row, pair, found``.

    ``cells`` holds the cells that are not empty (``row, pair, size, cell,
    value``), dealt out by ``row`` and ``pair``; ``size`` is the number of cells
    of a table.  ``found`` is null if digests are left that cannot be told apart.
    """
    keys, size = ["row", "pair", "size"], F.col("size")  # a column, so that all sizes share their compiled code
    state = cells.withColumn("found", F.lit(0).cast("long"))
    value = F.col("value")
    single = (value != 0) & (_check(value) == value.bitwiseAND(F.lit(CHECK_MASK)))

    for turn in range(TURNS):
        # A digest has one cell in each table, so none is found twice in a turn.  It leaves its
        # cell, is taken out of its two others, and counts in a place of its own.
        table = turn % TABLES
        first, second = (t * size + _place(value, t, size) for t in range(TABLES) if t != table)
        alone, part = F.col("alone"), F.col("part")
        state = state.select("*", (single & (F.floor(F.col("cell") / size) == table)).alias("alone")).select(
            "*", F.explode(F.when(alone, F.lit([0, 1, 2])).otherwise(F.lit([0]))).alias("part")).select(
            *keys,
            F.when(~alone, F.col("cell")).when(part == 0, first).when(part == 1, second).otherwise(-1).alias("cell"),
            F.when(alone & (part == 2), 0).otherwise(value).alias("value"),
            F.when(~alone, F.col("found")).when(part == 2, 1).otherwise(0).alias("found"),
        ).groupBy(*keys, "cell").agg(
            F.bit_xor("value").alias("value"), F.sum("found").alias("found")).where("value <> 0 or found > 0")
    return state.groupBy("row", "pair").agg(F.when(F.max(value != 0), None).otherwise(F.sum("found")).alias("found"))


def fingerprint(digests: Column, cells: Column) -> Column:
    """A fingerprint as text: the number of digests and the cells in hexadecimal."""
    empty = F.array_repeat(F.lit(0).cast("long"), TABLES * TABLE_CELLS)
    return F.concat_ws(":", F.size(digests).cast("string"), F.array_join(
        F.transform(F.coalesce(cells, empty), lambda c: F.lpad(F.hex(c), 16, "0")), ""))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text, own, next_text, next``: every text and its digests with those of the next higher id; the last has the first's.

    Documents are dealt out by ranges of their ids, so that neighbours meet in
    one task; the first one of each range also goes to the range before.
    Missing ids come first, rows with equal ids are ordered by their texts'
    hashes, and null texts count as empty.
    """
    spark = documents.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = documents.select("doc_id", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = texts.select(F.array_sort(F.array_distinct(F.concat(
        F.array(F.min("place")), F.percentile_approx("place", [i / ranges for i in range(ranges)], 20 * ranges))))).scalar()
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(ranges.bit_length() + 1))])
    found = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(
        F.get("bounds", at + step) <= F.col("place"), at + step).otherwise(at))
    dealt = texts.withColumn("own_digests", digests(F.col("text"))).withColumn("bounds", bounds).withColumn("own", found)
    before = F.when(F.col("own") == 0, F.size("bounds") - 1).otherwise(F.col("own") - 1)
    ranges_of = F.when(F.col("place") == F.get("bounds", F.col("own")), F.array("own", before)).otherwise(F.array("own"))
    order = Window.partitionBy("range").orderBy("guest", "place", F.xxhash64("text"))
    return dealt.select("doc_id", "place", "text", "own_digests", F.posexplode(ranges_of).alias("guest", "range")).select(
        "doc_id", "text", F.col("own_digests").alias("own"), "guest", F.lead("text").over(order).alias("next_text"),
        F.lead("own_digests").over(order).alias("next")).where("guest = 0").drop("guest")


def _differences(rows: DataFrame, cells_of: DataFrame) -> DataFrame:
    """Numbers of digests in which each row's text differs from its ``edited`` and its ``next`` one.

    ``cells_of`` holds the fingerprint cells of each ``row`` and ``version``.
    """
    # Peeling takes far longer than reading, so few bytes are worth a task: the number of partitions is held.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pairs(*columns: Column) -> DataFrame:
        return rows.select("row", F.inline(F.array(*columns))).repartition(partitions, "row", "pair")

    # One sketch subtracted from another: the text's own cells go to both pairs.
    of_pair = F.when(F.col("version") == "own", F.lit(list(PAIRS))).otherwise(F.array("version"))
    cells = cells_of.select("row", F.explode(of_pair).alias("pair"), "cells").repartition(partitions, "row", "pair").select(
        "row", "pair", F.floor(F.size("cells") / TABLES).cast("int").alias("size"), F.posexplode("cells").alias("cell", "value")).groupBy(
        "row", "pair", "size", "cell").agg(F.bit_xor("value").alias("value"))
    digests_of = pairs(*[F.struct(F.lit(p).alias("pair"), F.concat("own", p).alias("digests")) for p in PAIRS])
    done, growth, size = [], 1, F.col("size")
    while True:
        counted = materialize(count_differing(cells.where("value <> 0")), "fingerprint_differences")
        done.append(counted.where("found is not null"))
        pending = counted.where("found is null").select("row", "pair")
        if pending.isEmpty():
            break
        enough = (F.pow(F.lit(2), F.ceil(F.log2(F.size("digests") / 1.5))) * growth).cast("int")
        cells = digests_of.join(pending, ["row", "pair"]).select(
            "row", "pair", enough.alias("size"), F.explode("digests").alias("digest")).select(
            "row", "pair", "size", F.inline(F.array(*[F.struct(
                (t * size + _place(F.col("digest"), t, size)).alias("cell"), F.col("digest").alias("value"))
                for t in range(TABLES)]))).groupBy("row", "pair", "size", "cell").agg(F.bit_xor("value").alias("value"))
        growth *= GROWTH
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.groupBy("row").agg(*[F.sum(F.when(F.col("pair") == p, F.col("found"))).alias(f"of_{p}") for p in PAIRS])


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited version keeps the first half of the text and goes on with the
    beginning of the next document.  ``near_edited`` and ``near_next`` are the
    shares of passages that a fingerprint has in common with that of the
    edited text and of the next document: 1 for equal texts, 0 if nothing is
    shared.  Null texts count as empty, and empty texts are equal.
    """
    n = F.length("text")
    replaced = F.floor(n / 2).cast("int")
    texts = with_next_text(documents).select(
        "doc_id", "own", "next", n.cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), n - replaced), F.substr("next_text", F.lit(1), replaced)).alias("edited_text"))
    rows = materialize(texts.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "own",
        digests(F.col("edited_text")).alias("edited"), "next", F.monotonically_increasing_id().alias("row")), "fingerprint_digests")
    versions = F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("digests")) for v in ("own", *PAIRS)])
    cells_of = materialize(sketches(rows.select("row", F.inline(versions)).select(
        "row", "version", F.explode("digests").alias("digest")), "row", "version"), "fingerprint_cells")

    def near(other: str) -> Column:
        both = F.size("own") + F.size(other)
        return F.when(both == 0, F.lit(1.0)).otherwise(1 - F.coalesce(f"of_{other}", F.lit(0)) / both)

    def cells(version: str) -> DataFrame:
        return cells_of.where(F.col("version") == version).select("row", F.col("cells").alias(f"{version}_cells"))

    return rows.join(_differences(rows, cells_of), "row", "left").join(cells("own"), "row", "left").join(
        cells("edited"), "row", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own"), F.col("own_cells")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("edited_cells")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next").alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with an edited version and the next document."""
    return compare_neighbours(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


# Length of every text and digest of its edited version.
EDITED_TEXTS_SQL = r"""
WITH texts AS (SELECT doc_id, COALESCE(text, '') AS text FROM documents),
pairs AS (SELECT doc_id, text, length(text) AS n,
                 COALESCE(lead(text) OVER (ORDER BY doc_id), first_value(text) OVER (ORDER BY doc_id)) AS next FROM texts)
SELECT doc_id, n AS n_chars, sha256(left(text, n - n // 2) || left(next, n // 2)) AS edited_sha256 FROM pairs
"""
