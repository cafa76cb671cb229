"""Streaming upkeep equals the batch result, whatever the arrival grouping, and resumes."""

import datetime as dt
from collections import Counter

from rosterlink.operators.accounts import latest_accounts
from rosterlink.plans.accounts import upsert_accounts
from rosterlink.sources.audit import read_audit_log


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_accounts_absent_from_an_export_stay(spark, data_dir, scratch):
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "directory_accounts.parquet"))
    first, second = rows.where("hash(samaccountname) % 2 = 0"), rows.where("hash(samaccountname) % 3 = 0")
    for part in (first, second, second.limit(5)):
        stored = upsert_accounts(spark, part, "stream_test.upserted", scratch)
    assert _rows(stored) == _rows(latest_accounts(None, first.unionByName(second)))
