"""Inputs shared by the packaged jobs.

Each job takes a SparkSession and the folder holding the input tables.  The
report date and run time default to fixed values so a rerun reproduces its
output; pass `as_of` / `now` for a live run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators import cleanse, reconcile
from rosterlink.sources import tables

# Report date and run time the packaged jobs use unless given others.
REPORT_DATE = dt.date(2026, 6, 15)
RUN_TIME = dt.datetime(2026, 7, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def silver_roster(spark: SparkSession, folder: str, now=RUN_TIME) -> DataFrame:
    return cleanse.silver_roster(tables.read_table(spark, folder, tables.ROSTER), now)


def credential_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return tables.scan_existing(spark, folder, tables.CREDENTIAL_FEEDS)


def silver_credentials(spark: SparkSession, folder: str, now=RUN_TIME) -> DataFrame:
    silver = cleanse.silver_credentials(credential_feeds(spark, folder), now)
    if silver is None:
        raise FileNotFoundError(f"no credential feed found in {folder}")
    return silver


def directory(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.DIRECTORY)


def master_status(
    spark: SparkSession, folder: str, as_of=REPORT_DATE, now=RUN_TIME
) -> DataFrame:
    """The gold report over the tables in `folder`."""
    return reconcile.master_status(
        silver_roster(spark, folder, now),
        silver_credentials(spark, folder, now),
        directory(spark, folder),
        as_of,
    )
