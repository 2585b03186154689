"""Where jobs write their tables.

Jobs write every table they produce under a shared folder: the session's
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).  On a
cluster that setting names storage every executor can reach; only a local
session without it gets a fresh temporary folder.  Each run writes under a
new unique sub-folder, so a job never overwrites a table it is reading.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and streaming checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for job output")
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="reelhouse-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd-checkpoints")
        root = _LOCAL_ROOTS[key]
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job."""
    return f"{shared_root(spark)}/reelhouse/{job}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table as Parquet and read it back, cutting the plan's lineage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table once under the shared folder and read it back.

    Used where a plan reads the same derived table several times (a query
    set used for sizing and for scoring), so it is computed once and the
    lineage is cut for recovery.
    """
    return write_and_reload(df, run_dir(df.sparkSession, job) + "/intermediate")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run pandas functions in tasks pickle references to this
    package's functions, so executors must be able to import it.  The
    package is zipped once per application into a temporary folder of the
    driver's own machine; ``addPyFile`` serves that file to every executor,
    so neither the shared folder nor its kind of storage matters.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="reelhouse-lib-"), "reelhouse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
