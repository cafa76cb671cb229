"""The ingest audit log: one CSV folder per run under a log folder.

The log is the only state kept between runs besides the tables.  It is
written partitioned by run_id (one sub-folder per run, so appending a run
never rewrites another) and read back with a fixed schema; timestamps are
stored as ISO text at full microsecond precision so an unchanged file never
looks newer than its logged modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.sources.csv_files import exact_csv
from rosterlink.sources.tables import read_if_there

AUDIT_SCHEMA = (
    "run_id string, file_name string, table_name string, row_count bigint, "
    "file_last_modified timestamp, source_folder string, ingested_at timestamp, status string"
)
_FILE_SCHEMA = (
    "file_name string, table_name string, row_count bigint, file_last_modified timestamp, "
    "source_folder string, ingested_at timestamp, status string, run_id string"
)
_ORDER = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]


def read_audit_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All audit rows in the folder; a missing or empty folder is a first run (no rows)."""
    df = read_if_there(lambda: exact_csv(spark.read.schema(_FILE_SCHEMA)).csv(log_dir))
    if df is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return df.select(*_ORDER)


def write_audit_rows(rows: DataFrame, log_dir: str) -> None:
    """Write audit rows, each run's as its own partition (rewriting only those partitions).

    Nothing is written for an empty run.  Rewriting the same run's partition
    is idempotent, which makes a resumed run safe to finish twice.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        exact_csv(
            rows.select(*_ORDER).repartition("run_id").write.mode("overwrite").partitionBy("run_id"), writing=True
        ).csv(log_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def audit_log_from_table(log: DataFrame) -> DataFrame:
    """An audit log held as a table, with the log's column order and types."""
    return log.select(*[F.col(c) for c in _ORDER])
