"""Incremental ingest planning over the landing manifest and the audit log.

Routing, change detection and the per-table snapshot choice are DataFrame
operators, so planning is one distributed query over however many files
and log rows exist.  Only the resulting plan (one row per target table)
ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.cleanse import now_literal

SUCCESS = "success"
FAILED_PREFIX = "failed: "
ERROR_LIMIT = 200

AUDIT_COLUMNS = (
    "run_id",
    "file_name",
    "table_name",
    "row_count",
    "file_last_modified",
    "source_folder",
    "ingested_at",
    "status",
)


def route_files(files: DataFrame, routes: DataFrame) -> DataFrame:
    """`files` with table_name and priority of the first route whose pattern the name contains, ignoring case."""
    names = files.select(F.col("file_name").alias("_name")).distinct()
    fits = F.contains(F.lower("_name"), F.lower("pattern"))
    first = names.join(routes.select("priority", "pattern", "table_name"), fits).groupBy("_name").agg(
        F.min_by("table_name", "priority").alias("table_name"), F.min("priority").alias("priority")
    )
    return files.drop("table_name", "priority").join(first, F.col("file_name") == F.col("_name"), "left").drop("_name")


def is_success(status: Column) -> Column:
    return status == SUCCESS


def newest_run(log: DataFrame) -> DataFrame:
    """Rows of the run with the greatest run_id (text order is time order)."""
    return log.where(F.col("run_id") == log.select(F.max("run_id")).scalar())


def last_success(log: DataFrame, history: str = "all") -> DataFrame:
    """Per file: latest successfully loaded modification time, its run, success count.

    history='all' reads every run; history='latest' only the newest run, so
    files that run did not attempt count as never loaded.
    """
    if history == "latest":
        log = newest_run(log)
    elif history != "all":
        raise ValueError("history must be 'all' or 'latest'")
    return (
        log.where(is_success(F.col("status")))
        .groupBy("file_name")
        .agg(
            F.max("file_last_modified").alias("last_modified"),
            F.max_by("run_id", F.struct("file_last_modified", "run_id")).alias("last_run_id"),
            F.count(F.lit(1)).alias("successes"),
        )
    )


def detect_changes(routed: DataFrame, seen: DataFrame) -> DataFrame:
    """NEW when never loaded, MODIFIED when strictly newer, else SKIP."""
    prev = seen.select("file_name", F.col("last_modified").alias("prev_modified"))
    change = (
        F.when(F.col("prev_modified").isNull(), "NEW")
        .when(F.col("modified") > F.col("prev_modified"), "MODIFIED")
        .otherwise("SKIP")
    )
    return (
        routed.where(F.col("table_name").isNotNull())
        .join(prev, "file_name", "left")
        .withColumn("change", change)
    )


def pick_snapshot(changes: DataFrame) -> DataFrame:
    """Per table, the newest routed file (ties: greater name) and whether it must load."""
    winner = F.max_by(
        F.struct("file_name", "modified", "change"), F.struct("modified", "file_name")
    )
    return (
        changes.groupBy("table_name")
        .agg(winner.alias("w"))
        .select(
            "table_name",
            F.col("w.file_name").alias("file_name"),
            F.col("w.modified").alias("modified"),
            F.col("w.change").alias("change"),
            F.col("w.change").isin("NEW", "MODIFIED").alias("load"),
        )
    )


def run_id_of(now: dt.datetime) -> str:
    return now.strftime("%Y%m%d_%H%M%S")


def audit_rows(
    outcomes: DataFrame, now: dt.datetime, source_folder: str, run_id: str | None = None
) -> DataFrame:
    """The audit log rows of one run from per-file outcomes.

    Outcomes: file_name, table_name, modified, rows, error (NULL on success).
    """
    ok = F.col("error").isNull()
    return outcomes.select(
        F.lit(run_id or run_id_of(now)).alias("run_id"),
        "file_name",
        F.when(ok, F.col("table_name")).otherwise(F.lit("")).alias("table_name"),
        F.when(ok, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        F.col("modified").alias("file_last_modified"),
        F.lit(source_folder).alias("source_folder"),
        now_literal(now).alias("ingested_at"),
        F.when(ok, F.lit(SUCCESS))
        .otherwise(F.concat(F.lit(FAILED_PREFIX), F.substring(F.col("error"), 1, ERROR_LIMIT)))
        .alias("status"),
    )


# --- reports over the audit log -------------------------------------------------


def run_summary(log: DataFrame) -> DataFrame:
    outcome = F.when(is_success(F.col("status")), "success").otherwise("failed")
    return log.groupBy("run_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
    )


def file_load_history(log: DataFrame) -> DataFrame:
    ok = is_success(F.col("status"))
    order = F.struct("ingested_at", "run_id")
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.count(F.when(~ok, 1)).alias("failures"),
        F.min("ingested_at").alias("first_attempt_at"),
        F.max("ingested_at").alias("last_attempt_at"),
        F.max_by("status", order).alias("last_status"),
        F.max_by("row_count", F.when(ok, order)).alias("loaded_rows"),
    )


def ingest_failures(log: DataFrame) -> DataFrame:
    status = F.col("status")
    error = F.when(status.startswith(FAILED_PREFIX), F.expr(f"substring(status, {len(FAILED_PREFIX) + 1})")).otherwise(status)
    return (
        log.where(~is_success(status))
        .groupBy(error.alias("error"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("file_name").alias("files"),
            F.max("ingested_at").alias("last_failed_at"),
        )
    )


def ingest_lag(log: DataFrame) -> DataFrame:
    lag = (F.unix_micros("ingested_at") - F.unix_micros("file_last_modified")) / F.lit(3_600_000_000.0)
    return (
        log.where(is_success(F.col("status")))
        .withColumn("lag_hours", lag)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.avg("lag_hours").alias("mean_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.max("ingested_at").alias("last_load_at"),
        )
    )
