"""Helpers comparing DataFrame job output with reference SQL run in DuckDB."""

import datetime as dt
import decimal
from collections import Counter

import duckdb

from rosterlink.plans import jobs

INPUTS = [
    "contractor_roster", "badge_feed_ars", "badge_feed_ers", "badge_feed_nass", "badge_feed_nifa",
    "directory_accounts", "landed_files", "ingest_log", "file_routes", "review_decisions",
]

JOB_FOR = {"master_status": jobs.gold_report, "silver_credentials": jobs.silver_credentials_table}


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def spark_rows(spark, folder, name):
    df = job(name)(spark, str(folder))
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def diff(spark, folder, name, sql):
    s_cols, s_rows = spark_rows(spark, folder, name)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns {s_cols} != {d_cols}")
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).elements())[:3]
        only_d = list((d_rows - s_rows).elements())[:3]
        problems.append(
            f"rows differ: spark={sum(s_rows.values())} sql={sum(d_rows.values())} "
            f"only_spark={only_s} only_sql={only_d}"
        )
    return problems
