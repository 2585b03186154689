"""Continuous upserts of the catalog feed into the stored movie table, merge-on-read.

Each micro-batch writes only its own changes, reduced to one row per title
(the highest-seq values and the highest-seq valid vector, with their
sequence numbers), to a folder named by its batch id in overwrite mode: the
per-batch cost follows the batch, not the store, and a replayed batch
rewrites the same folder.  The current store is the base table merged with
every committed change: changes reduce per title by sequence (an
associative, order-free reduction), so the result is the same however the
feed is cut into batches, in whatever order they arrive, and after any
restart.  New titles get fresh ids above every stored id in tconst order,
exactly as the batch upsert assigns them.  ``compact`` folds the changes
into a new base, which keeps the sequence numbers so older changes arriving
later still lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import feed as fd
from reelhouse.operators.merge import STORE_COLUMNS, number_new_rows
from reelhouse.plans.store_updates import SAVE_CATALOG_TO_STORE_SQL
from reelhouse.sources import workspace
from reelhouse.sources.tables import read_stream_table, read_table
from reelhouse.streaming.versions import VersionedTable

STORED_WIDTH = 73
UPDATED = ("primary_title", "start_year", "genres", "directors", "actors")
CHANGE_COLUMNS = ("tconst", *UPDATED, "seq", "embedding", "vec_seq")


def batch_changes(batch: DataFrame, width: int = STORED_WIDTH) -> DataFrame:
    """One change row per title of a batch of feed rows."""
    rows = fd.distinct_deliveries(batch)
    valid_vec = F.col("embedding").isNotNull() & (F.size("embedding") == width)
    vec_seq = rows.groupBy("tconst").agg(F.max(F.when(valid_vec, F.col("seq"))).alias("vec_seq"))
    return fd.incoming_values(rows, width).join(vec_seq, "tconst").select(*CHANGE_COLUMNS)


def reduce_changes(changes: DataFrame) -> DataFrame:
    """Changes of many batches reduced per title: newest values by seq, newest vector by vec_seq."""
    return changes.groupBy("tconst").agg(
        F.max_by(F.struct(*UPDATED), "seq").alias("_v"), F.max("seq").alias("seq"),
        F.max_by("embedding", "vec_seq").alias("embedding"), F.max("vec_seq").alias("vec_seq"),
    ).select("tconst", *[F.col(f"_v.{c}").alias(c) for c in UPDATED], "seq", "embedding", "vec_seq")


def with_sequences(store: DataFrame) -> DataFrame:
    """A store without sequence columns, as a base none of whose values came from the feed."""
    if "feed_seq" in store.columns:
        return store
    return store.select(*STORE_COLUMNS, F.lit(None).cast("bigint").alias("feed_seq"),
                        F.lit(None).cast("bigint").alias("vec_seq"))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The base (with sequence columns) after reduced changes; a change applies only if newer.

    Base rows go through one left join with the changes; titles not in the
    base come from an anti join against the base keys and get fresh ids.
    """
    inc = workspace.materialize(
        changes.select("tconst", *[F.col(c).alias(f"_in_{c}") for c in (*UPDATED, "embedding")],
                       F.col("seq").alias("_seq"), F.col("vec_seq").alias("_vseq")), "reduced_changes")
    never = F.lit(-1).cast("bigint")
    take_attr = F.col("_seq").isNotNull() & (F.col("_seq") > F.coalesce("feed_seq", never))
    take_vec = F.col("_vseq").isNotNull() & (F.col("_vseq") > F.coalesce("vec_seq", never))

    def pick(c: str) -> Column:
        return F.when(take_attr, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c)

    kept = base.join(inc, "tconst", "left").select(
        "id", "tconst", *[pick(c) for c in UPDATED],
        F.when(take_vec, F.col("_in_embedding")).otherwise(F.col("embedding")).alias("embedding"),
        F.when(take_attr, F.col("_seq")).otherwise(F.col("feed_seq")).alias("feed_seq"),
        F.when(take_vec, F.col("_vseq")).otherwise(F.col("vec_seq")).alias("vec_seq"))
    fresh = inc.join(base.select("tconst"), "tconst", "left_anti").select(
        "tconst", *[F.col(f"_in_{c}").alias(c) for c in UPDATED],
        F.col("_in_embedding").alias("embedding"), F.col("_seq").alias("feed_seq"),
        F.col("_vseq").alias("vec_seq"))
    return kept.unionByName(number_new_rows(fresh, base).select(*kept.columns))


class StreamedStore:
    """A store kept as a base table plus per-batch change folders under ``state_dir``."""

    def __init__(self, spark: SparkSession, initial: DataFrame, state_dir: str):
        self.spark = spark
        self.initial = initial
        self.changes = VersionedTable(spark, f"{state_dir}/changes")
        self.bases = VersionedTable(spark, f"{state_dir}/bases")

    def _base(self) -> tuple[DataFrame, int]:
        """The newest compacted base and the batch id it covers (-1 for the initial store)."""
        ids = self.bases.committed()
        if not ids:
            return with_sequences(self.initial), -1
        return self.spark.read.parquet(self.bases.path(ids[-1])), ids[-1]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_changes(batch), batch_id)

    def current(self, with_seq: bool = False) -> DataFrame:
        """Base merged with every committed change newer than it."""
        base, covered = self._base()
        pending = [self.changes.path(b) for b in self.changes.committed() if b > covered]
        merged = base
        if pending:
            merged = apply_changes(base, reduce_changes(self.spark.read.parquet(*pending)))
        return merged if with_seq else merged.select(*STORE_COLUMNS)

    def compact(self) -> None:
        """Fold every committed change into a new base."""
        committed = self.changes.committed()
        if committed:
            self.bases.write(self.current(with_seq=True), committed[-1])


def run_store_upserts(spark: SparkSession, store: DataFrame, feed_stream: DataFrame, state_dir: str,
                      compact_every: int = 0) -> DataFrame:
    """Consume everything available on the feed stream under ``state_dir``; returns the current store.

    Calling again with the same ``state_dir`` resumes from the checkpoint.
    With ``compact_every`` > 0, every that many batches the changes are
    folded into a new base.
    """
    table = StreamedStore(spark, store, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    query = (feed_stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current()


def stream_store_upserts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Apply the catalog feed to the store as a stream; returns the store after the whole feed."""
    state_dir = state_dir or workspace.run_dir(spark, "stream_store_upserts")
    feed = read_stream_table(spark, tables_dir, "catalog_feed", max_files_per_trigger)
    return run_store_upserts(spark, read_table(spark, tables_dir, "movie_store"), feed, state_dir)


# Reference SQL: after the whole feed, the stream equals the batch upsert.
STREAM_STORE_UPSERTS_SQL = SAVE_CATALOG_TO_STORE_SQL
