"""The daily refresh: landing folder -> bronze -> silver -> gold.

Stages run in order as Spark jobs.  Silver and gold are full recomputes
from the current snapshots, so they are naturally safe to rerun; bronze
resumes an unfinished run from its saved plan.  Rerunning after a stop at
any point therefore ends with the same tables and log as one complete run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.operators import cleanse, reconcile, reports
from rosterlink.plans import bronze
from rosterlink.sources import tables

ROSTER_TABLE = "contractor_roster_bronze"


def _bronze_tables(spark: SparkSession, database: str, routes: DataFrame) -> dict[str, DataFrame]:
    names = [r["table_name"] for r in routes.select("table_name").distinct().collect()]
    return {n: spark.table(f"{database}.{n}") for n in sorted(names) if spark.catalog.tableExists(f"{database}.{n}")}


def refresh_all(
    spark: SparkSession,
    landed: DataFrame,
    routes: DataFrame,
    directory: DataFrame,
    root: str,
    now: dt.datetime,
    as_of,
    database: str = "bronze",
    on_table_loaded=None,
    silver_database: str = "silver",
    gold_database: str = "gold",
) -> DataFrame:
    """Run every stage and return the stored gold report.

    Silver and gold are rebuilt even when no file changed, as the report
    depends on the date.  Credential feeds are the routed bronze tables other
    than the roster.  A gold report that fails a quality check stops the refresh,
    and the gold table keeps its previous rows.
    """
    bronze.ingest_bronze(
        spark, landed, routes, f"{root}/log", f"{root}/bronze", now,
        database=database, on_table_loaded=on_table_loaded,
    )
    loaded = _bronze_tables(spark, database, routes)
    if ROSTER_TABLE not in loaded:
        raise RuntimeError("no roster snapshot in bronze; gold not refreshed")
    roster = cleanse.silver_roster(loaded.pop(ROSTER_TABLE), now)
    roster = tables.overwrite_snapshot(spark, roster, f"{silver_database}.roster", f"{root}/silver")
    creds = cleanse.silver_credentials(
        {name.replace("_bronze", ""): df for name, df in loaded.items()}, now
    )
    if creds is not None:
        creds = tables.overwrite_snapshot(spark, creds, f"{silver_database}.credentials", f"{root}/silver")
    elif spark.catalog.tableExists(f"{silver_database}.credentials"):
        creds = spark.table(f"{silver_database}.credentials")
    else:
        raise RuntimeError("no credential feed in bronze; gold not refreshed")
    gold = reconcile.master_status(roster, creds, directory, as_of)

    def check(written: DataFrame) -> None:
        reports.require_quality(reports.gold_quality_checks(written, roster, creds, directory))

    return tables.overwrite_snapshot(spark, gold, f"{gold_database}.master_status", f"{root}/gold", check=check)


def log_of(spark: SparkSession, root: str) -> DataFrame:
    from rosterlink.sources.audit import read_audit_log

    return read_audit_log(spark, f"{root}/log").orderBy(F.col("run_id"), F.col("file_name"))
