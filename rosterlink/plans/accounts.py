"""The stored table of current directory accounts, kept up to date by upserts."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.operators.accounts import latest_accounts

# Accounts are spread over so many partitions; an upsert rewrites those it touches.
BUCKETS = 32


def table_for(folder: str, name: str = "directory_current") -> str:
    """A table name of its own for each input folder, so that their accounts never mix."""
    return f"silver.{name}_{zlib.crc32(folder.encode()):08x}"


def upsert_accounts(spark: SparkSession, updates: DataFrame, table: str, root: str) -> DataFrame:
    """Merge export rows into `table` and return it; accounts absent from them stay.

    New files go to a folder of their own under `root`, and then the touched
    partitions are pointed there.  So readers see old or new rows, never none,
    and a repeated upsert neither reads what it writes nor changes the result.
    """
    bucket = F.pmod(F.hash("samaccountname"), F.lit(BUCKETS))
    columns = ", ".join(f"`{c}` {t}" for c, t in latest_accounts(None, updates).dtypes)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{folder}'"
    )
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]
    current = spark.table(table).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = latest_accounts(current, updates)
    merged.withColumn("bucket", bucket).write.mode("append").partitionBy("bucket").parquet(folder)
    for number in touched:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (bucket={number}) LOCATION '{folder}/bucket={number}'")
        spark.sql(f"ALTER TABLE {table} PARTITION (bucket={number}) SET LOCATION '{folder}/bucket={number}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("bucket")
