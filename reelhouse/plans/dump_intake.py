"""Taking in the tab-separated dumps: typed tables of the good lines, a quarantine table of the broken ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources import workspace
from reelhouse.sources.dumps import DUMPS, broken_lines, read_dumps


def quarantine_dump_lines(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Read the four dumps of a folder and set aside lines with too few or too many fields.

    Writes one typed table per dump, the quarantine table and a report of
    good and broken lines per dump.  Returns the quarantine table: ``dump,
    line, fields, reason, copies``, one row per distinct broken line.
    """
    out = workspace.run_dir(spark, "dump_intake")
    found = reduce(DataFrame.unionByName, [
        broken_lines(spark, f"{dumps_dir.rstrip('/')}/{file}").select(F.lit(name).alias("dump"), "*")
        for name, (file, _, _) in DUMPS.items()])
    quarantine = workspace.write_and_reload(found, f"{out}/quarantine")
    counts = []
    for name, rows in read_dumps(spark, dumps_dir).items():
        good = workspace.write_and_reload(rows, f"{out}/{name}")
        counts.append(good.agg(F.lit(name).alias("dump"), F.count("*").alias("good")))
    broken = quarantine.groupBy("dump").agg(F.sum("copies").alias("broken"))
    reduce(DataFrame.unionByName, counts).join(broken, "dump", "left").fillna(0, ["broken"]).coalesce(1).write.json(
        f"{out}/report")
    return quarantine
