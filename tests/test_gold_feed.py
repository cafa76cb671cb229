"""A report refreshed from changed people equals a full rebuild (all records made up)."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from rosterlink.operators import reconcile
from rosterlink.plans import gold_feed

ROSTER = "ID string, `Account_#` string, Contract_Status string, Begin_Date date, Expire_Date string, Description string, ingest_date timestamp"
CREDENTIALS = (
    "Employee_ID string, Last_Name string, First_Name string, Org_Association_Category string, "
    "Current_Issuance_Status string, UPN string, mission_area string, ingest_date timestamp"
)
DIRECTORY = (
    "employeeid string, samaccountname string, description string, lastlogon timestamp, accountlastmodified timestamp, "
    "accountdisabled string, ingest_date timestamp"
)
INGEST_TIMES = ("empowhr_ingest_date", "usaccess_ingest_date", "ad_ingest_date")


def rows(df, columns):
    return Counter(tuple(r) for r in df.select(*[f"`{c}`" for c in columns]).collect())


def test_refreshes_equal_rebuilds(spark, scratch):
    rng = random.Random(6)
    person = lambda: rng.choice([None, "", "x", *(f"{rng.randrange(12)}{end}" for end in ("", ".0", " "))])
    make = {
        "roster": lambda: (person(), "a", rng.choice(["A", "I"]), None, rng.choice([None, "2026-03-05", "2026-09-01"]), rng.choice([None, "d"])),
        "credentials": lambda: (
            person(), *rng.choice([("Ann", None), (None, "Ann")]), "o", rng.choice(["ACTIVE", "SUSPENDED"]), None, rng.choice(["ARS", "ERS"])
        ),
        "directory": lambda: (person(), rng.choice("uvw"), rng.choice(["LWOP", None]), None, None, rng.choice(["Disabled", None])),
    }
    schemas = {"roster": ROSTER, "credentials": CREDENTIALS, "directory": DIRECTORY}
    sources = {name: [made() for _ in range(18)] for name, made in make.items()}
    fed, table = Counter(), "feed_test.report"
    columns = [c for c in reconcile.GOLD_COLUMNS if c not in INGEST_TIMES]
    # Nothing changes before the third refresh; contracts run out before the fourth.
    steps = [("2026-03-01", 0), ("2026-03-01", 0), ("2026-03-02", 5), ("2026-03-09", 0), ("2026-03-09", 40)]
    for day, (as_of, edits) in enumerate(steps, 1):
        for _ in range(edits):
            name = rng.choice(list(make))
            at = rng.randrange(len(sources[name]) + 1)
            sources[name][at : at + rng.randrange(2)] = [make[name]()] * rng.randrange(3)
        now = dt.datetime(2026, 3, day)
        tables = [spark.createDataFrame([(*r, now) for r in sources[name]], schema) for name, schema in schemas.items()]
        changes = gold_feed.refresh_gold(*tables, as_of, table, scratch).collect()
        rebuilt = reconcile.master_status(*tables, as_of)
        assert rows(spark.table(table), columns) == rows(rebuilt, columns)
        assert tuple(spark.table(table).columns) == reconcile.GOLD_COLUMNS
        assert all(r["change"] for r in changes)
        assert bool(changes) == (day != 2)
        fed.update({tuple(r)[:-1]: r["change"] for r in changes})
        assert +fed == rows(rebuilt, gold_feed.FEED_COLUMNS)
    spark.sql("DROP DATABASE feed_test CASCADE")


def test_unchanged_people_are_not_joined_again(spark, scratch):
    roster = spark.createDataFrame([(str(i), "a", "A", None, "2027-01-01", None, dt.datetime(2026, 1, 1)) for i in range(50)], ROSTER)
    none = spark.createDataFrame([], CREDENTIALS), spark.createDataFrame([], DIRECTORY)
    gold_feed.refresh_gold(roster, *none, "2026-01-01", "feed_rows.report", scratch)
    edited = roster.withColumn("ingest_date", F.lit(dt.datetime(2026, 1, 2))).withColumn(
        "Contract_Status", F.when(F.col("ID") == "7", "I").otherwise(F.col("Contract_Status"))
    )
    changes = gold_feed.refresh_gold(edited, *none, "2026-01-02", "feed_rows.report", scratch).collect()
    assert sorted((r["emplid"], r["EmpowHR_Status"], r["change"]) for r in changes) == [(7, "Active", -1), (7, "Inactive", 1)]
    joined_today = spark.table("feed_rows.report").where(F.col("empowhr_ingest_date") == dt.datetime(2026, 1, 2))
    assert [r["emplid"] for r in joined_today.collect()] == [7]
    spark.sql("DROP DATABASE feed_rows CASCADE")


def test_joined_rows_are_stored_once(spark, scratch):
    roster = spark.createDataFrame([("1", "a", "A", None, "2027-01-01", None, dt.datetime(2026, 1, 1))], ROSTER)
    none = spark.createDataFrame([], CREDENTIALS), spark.createDataFrame([], DIRECTORY)
    gold_feed.refresh_gold(roster, *none, "2026-01-01", "feed_once.report", scratch)
    (version,) = os.listdir(scratch)
    assert sorted(os.listdir(f"{scratch}/{version}")) == ["changes", "people", "report"]
    spark.sql("DROP DATABASE feed_once CASCADE")
