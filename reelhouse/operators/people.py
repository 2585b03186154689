"""Person name vectors: the current vector per (name, role) and mean pooling into people blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.dedupe import latest_by
from reelhouse.operators.text_vectors import mean_elements


def current_person_vectors(person_vectors: DataFrame) -> DataFrame:
    """One row per (person_name, person_type): the vector with the latest ``updated_at``."""
    return latest_by(person_vectors, ["person_name", "person_type"], "updated_at",
                     ["embedding", "updated_at"])


def pooled_blocks(keyed_lists: DataFrame, key: str, current: DataFrame, dim: int,
                  roles: tuple[tuple[str, str], ...] = (("director", "directors"), ("actor", "actors")),
                  ) -> DataFrame:
    """Per key, the element-wise mean of the current vectors of each role's listed names.

    ``keyed_lists`` has ``key`` and one list column per role.  Repeated names
    count each time; null names and names without a vector are skipped; a
    block with nothing left is ``dim`` zeros.  Means are computed in double
    precision and stored as float, and are not renormalised.

    Every key keeps a row through an outer explode, so one aggregation on
    the key yields all blocks without joining back to the input.  Vectors are
    summed element by element before the shuffle; no list of them is built.
    """
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.col(col).alias("names"))
                      for role, col in roles])
    names = (keyed_lists.select(key, F.inline(pairs))
             .select(key, "role", F.explode_outer("names").alias("person_name")))
    vectors = current.select("person_name", F.col("person_type").alias("role"),
                             F.col("embedding").alias("_v"))
    joined = names.join(vectors, ["person_name", "role"], "left")
    grouped = joined.groupBy(key).agg(*[
        mean_elements(F.when(F.col("role") == role, F.col("_v")), dim).alias(f"_{role}") for role, _ in roles])
    return grouped.select(key, *[
        F.transform(f"_{role}", lambda x: F.coalesce(x, F.lit(0.0)).cast("float")).alias(f"{role}_block")
        for role, _ in roles])
