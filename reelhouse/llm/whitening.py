"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a whole-number grid first, so that sums are exact whatever
order Spark adds them in, and repeated vectors count once.  Spark computes
the covariance from partial sums, one small matrix a task; the leading
components come from contour integration (:mod:`reelhouse.llm.eigenpairs`),
and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.eigenpairs import leading_eigenpairs
from reelhouse.sources.tables import read_table
from reelhouse.sources.workspace import materialize, ship_library

COMPONENTS = 16
# An entry c becomes floor(64 * c) + 1,000,000.
GRID, SHIFT = 64, 1_000_000
# Larger entries do not fit the grid's exact sums.
LARGEST = 2.0 ** 31
# Components whose share of the largest eigenvalue is below this are rounding errors.
LEAST_SHARE = 1e-11

_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def grid_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and the grid vector ``x`` of every usable row.

    Dropped are null and empty vectors, those with a null entry or one that is
    not finite or too large for the grid, and those of another width than most.
    """
    usable = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST)))
    widths = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    most = widths.first()
    return usable.where(F.size("v") == (most["width"] if most else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c.cast("double") * GRID) + SHIFT).alias("x"))


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrices that ``of`` computes from a block of them.

    Each task sends one matrix, of a size that depends on the width alone.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = np.atleast_2d(of(np.stack(batch["x"])))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "entries": list(total)})

    lines = vectors.select("x").mapInPandas(partial, f"line int, entries array<{kind}>")
    entry = F.col("entry").cast("decimal(38,0)") if kind == "long" else F.col("entry")
    summed = lines.select("line", F.posexplode("entries").alias("at", "entry")).groupBy("line", "at").agg(
        F.sum(entry).alias("entry")).orderBy("line", "at").toArrow()
    return np.array(summed["entry"].to_pylist(), dtype=object if kind == "long" else float).reshape(
        int(summed["line"][-1].as_py()) + 1, -1)


def _deviations(away: np.ndarray, n: int, rest: np.ndarray) -> list[int | None]:
    """Exact sums of (n * away - rest) squared; none where they do not fit a long."""
    if (float(np.abs(away).max()) + 1) ** 2 * float(n) ** 2 * away.shape[1] < 2.0 ** 62:
        return ((n * away - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * away.astype(object) - rest) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every usable vector, one row each.

    The fit uses each distinct grid vector once: their number is ``n``.
    ``component`` counts from 1 by falling variance, ``whitened`` is the
    vector's centred projection over the component's standard deviation,
    ``explained`` the component's share of the whole variance, ``deviation``
    the squared distance from the mean times n squared (null beyond a long),
    and ``identity_error`` how far the covariance of the whitened fit vectors
    is from the identity at most.  Components without variance are left out, so
    a table whose vectors are all equal gives no rows, as does an empty one.
    Rows without an id keep a null ``vec_id``; repeated rows are all returned.
    """
    spark = table.sparkSession
    ship_library(spark)
    rows = grid_vectors(table, id_column, vector_column)
    fit = materialize(rows.select("x").distinct(), "whitening_fit")
    n = fit.count()
    if n < 2:
        return spark.createDataFrame([], _COLUMNS)
    sums = _total(fit, lambda x: x.sum(axis=0), "long")[0]
    base = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n for s in sums], dtype=object)
    below = rest.astype(float) / n  # the mean is base + below

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - below

    covariance = _total(fit, lambda x: (c := centred(x)).T @ c, "double") / n
    if not (spread := float(np.trace(covariance))):
        return spark.createDataFrame([], _COLUMNS)
    values, vectors = leading_eigenpairs(covariance, components)
    kept = values > LEAST_SHARE * values[0]
    values, project = values[kept], vectors[:, kept] / np.sqrt(values[kept])

    mean = _total(fit, lambda x: (centred(x) @ project).sum(axis=0), "double")[0] / n
    whitened = _total(fit, lambda x: (w := centred(x) @ project - mean).T @ w, "double") / n
    error = float(np.abs(whitened - np.eye(len(values))).max())

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"row": batch["row"], "deviation": pd.array(_deviations(x - base, n, rest), "Int64"),
                                    "parts": list(centred(x) @ project)})

    parts = rows.select(F.struct("vec_id").alias("row"), "x").mapInPandas(
        transform, "row struct<vec_id: long>, deviation long, parts array<double>")
    shares = F.array(*[F.lit(float(v) / spread) for v in values])
    return parts.select("row.vec_id", "deviation", F.posexplode("parts").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 whitened components of every stored embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
