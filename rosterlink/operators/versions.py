"""Differences between the two newest readable roster exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.keys import normalize_key
from rosterlink.operators import ingest
from rosterlink.sources import landing

ROSTER_TABLE = "contractor_roster_bronze"


def roster_version_diff(landed: DataFrame, routes: DataFrame, table: str = ROSTER_TABLE) -> DataFrame:
    """People added, removed or changed between the newest two readable roster files.

    A person's state in a file is the set of (Contract Status, Expire Date)
    pairs of their rows, values with outer spaces removed.
    """
    routed = ingest.route_files(landed, routes).where(F.col("table_name") == table)
    newest_first = routed.select("file_name").orderBy(F.desc("modified"), F.desc("file_name"))
    versions = []
    # Files are parsed one by one until two could be read, however many have landed.
    for (name,) in newest_first.toLocalIterator():
        cells = landing.read_landed(routed.where(F.col("file_name") == name))
        if cells.where(F.col("error").isNotNull()).isEmpty():
            versions.append(cells.withColumn("version", F.lit(len(versions) + 1)))
        if len(versions) == 2:
            break
    if len(versions) < 2:
        return landed.sparkSession.createDataFrame([], "emplid int, change string")

    def pick(header):
        return F.max(F.when(F.col("header") == header, F.trim(F.col("value"))))

    rows = (
        versions[0].unionByName(versions[1])
        .groupBy("version", "file_name", "row_no")
        .agg(pick("ID").alias("ID"), pick("Contract Status").alias("status"), pick("Expire Date").alias("expire"))
        .withColumn("emplid", normalize_key(F.col("ID")))
        .where(F.col("emplid").isNotNull())
    )
    states = rows.groupBy("version", "emplid").agg(
        F.array_sort(F.collect_set(F.struct("status", "expire"))).alias("state")
    )
    new = states.where(F.col("version") == 1).select("emplid", F.col("state").alias("new_state"))
    old = states.where(F.col("version") == 2).select("emplid", F.col("state").alias("old_state"))
    change = (
        F.when(F.col("old_state").isNull(), "added")
        .when(F.col("new_state").isNull(), "removed")
        .when(F.col("old_state") != F.col("new_state"), "changed")
    )
    diff = new.join(old, "emplid", "full").withColumn("change", change)
    return diff.where(F.col("change").isNotNull()).select("emplid", "change")
