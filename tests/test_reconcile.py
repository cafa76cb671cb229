"""Hand-derived cases for every overall-status and review-note rule."""

import datetime as dt

from pyspark.sql import functions as F

from rosterlink.functions import rules
from rosterlink.operators import cleanse, reconcile

AS_OF = dt.date(2026, 6, 15)
NOW = dt.datetime(2026, 6, 15, 8, 0, 0)
LIVE = "2027-01-01"

ROSTER_SCHEMA = "ID string, Account_No string, Contract_Status string, Begin_Date date, Expire_Date string, Justify string, Description string"
FEED_SCHEMA = "Employee_ID bigint, Last_Name string, First_Name string, Current_Issuance_Status string, UPN string"
DIR_SCHEMA = (
    "employeeid string, displayname string, samaccountname string, userprincipalname string, description string, "
    "accountdisabled string, lastlogon timestamp, accountlastmodified timestamp, ingest_date timestamp"
)

# (case, roster rows [(ID, status, expiry)], issuance states, accounts [(raw id, flag, description)],
#  expected [(Overall_Status, Review_Notes)] as a sorted list)
CASES = [
    (1, [("1", "A", LIVE)], ["ACTIVE"], [("1", "Enabled", "Contractor")], [("Active", "")]),
    (2, [("2", "A", "2026-06-15")], ["CARD DELIVERED"], [("2", None, None)], [("Active", "")]),
    (3, [("3", "A", "2026-06-14")], ["ACTIVE"], [("3", "Enabled", None)], [("Needs Review", rules.NOTE_CONTRACT_INACTIVE)]),
    (4, [("4", "A", None)], ["ACTIVE"], [("4", "Enabled", None)], [("Needs Review", rules.NOTE_CONTRACT_INACTIVE)]),
    (5, [("5", "I", LIVE)], [], [], [("Needs Review", rules.NOTE_NO_RECORDS)]),
    (6, [("6", "I", LIVE)], [], [("6", "Enabled", None)], [("Needs Review", rules.NOTE_AD_NO_PIV)]),
    (7, [("7", "A", LIVE)], [], [], [("Inactive", rules.NOTE_NO_RECORDS)]),
    (8, [("8", "A", LIVE)], [], [("8", "Enabled", None)], [("Needs Review", rules.NOTE_AD_NO_PIV)]),
    (9, [("9", "A", LIVE)], ["ACTIVE"], [], [("Needs Review", "")]),
    (10, [("10", "A", LIVE)], ["SUSPENDED"], [("10", "Enabled", None)], [("Needs Review", rules.NOTE_PIV_SUSPENDED)]),
    (11, [("11", "A", LIVE)], ["TERMINATED"], [("11", "Disabled", "Contractor")], [("Likely Inactive", "")]),
    (12, [("12", "A", LIVE)], ["ACTIVE"], [("12", "Disabled", "Contractor")], [("Inactive Account", "")]),
    (13, [("13", "A", LIVE)], ["ACTIVE"], [("13", "Disabled", None)], [("Needs Review", "")]),
    (14, [("14", "A", LIVE)], ["ACTIVE"], [("14", "Disabled", "LWOP, coming back")], [("Needs Review", rules.NOTE_LWOP)]),
    (15, [("15", "A", LIVE)], ["ACTIVE"], [("15", "Disabled", "coming back soon")], [("Needs Review", rules.NOTE_COMING_BACK)]),
    (16, [("16", "A", LIVE)], ["ACTIVE"], [("16", "Disabled", "lwop")], [("Inactive Account", "")]),
    (17, [("17", "A", LIVE)], [None], [("17", "Enabled", None)], [("Active", rules.NOTE_UNUSUAL_PIV)]),
    (
        18,
        [("018", "A", LIVE), ("18", "A", LIVE)],
        ["ACTIVE"],
        [("18", "Enabled", None)],
        [("Active", "Duplicate emplid in EmpowHR (2 records)")] * 2,
    ),
    (
        19,
        [("19", "A", LIVE)],
        ["ACTIVE", "TERMINATED"],
        [("19", "Enabled", None), ("19", "Enabled", None)],
        sorted([("Active", "")] * 2 + [("Likely Inactive", "")] * 2),
    ),
    (21, [("0", "A", LIVE)], [], [("0.0", "Enabled", None)], [("Inactive", rules.NOTE_NO_RECORDS)]),
    (22, [("22", "a", LIVE)], ["ACTIVE"], [("22", "Enabled", None)], [("Needs Review", rules.NOTE_CONTRACT_INACTIVE)]),
    (23, [("23", "A", "03/04/2027")], ["ACTIVE"], [("23", "Enabled", None)], [("Needs Review", rules.NOTE_CONTRACT_INACTIVE)]),
    (24, [("24", "A", "2027-01-01 00:00:00")], ["active"], [("24", "Enabled", None)], [("Active", rules.NOTE_UNUSUAL_PIV)]),
]


def _inputs(spark):
    roster, creds, accounts = [], [], []
    for _, rows, issuance, accts, _ in CASES:
        for emp, status, expiry in rows:
            roster.append((emp, "00-0000", status, None, expiry, None, "made-up test row"))
        key = int(rows[0][0]) if rows[0][0] is not None else None
        for state in issuance:
            creds.append((key, "Doe", "Jan", state, "jan.doe@dept.example"))
        for raw, flag, desc in accts:
            accounts.append((raw, "Doe, Jan", f"jdoe{raw}", "jan.doe@dept.example", desc, flag, None, NOW, NOW))
    # Case 20: two roster rows without an id.
    roster += [(None, "00-0000", "A", None, LIVE, None, None), (None, "00-0001", "A", None, LIVE, None, None)]
    r = spark.createDataFrame(roster, ROSTER_SCHEMA)
    c = spark.createDataFrame(creds, FEED_SCHEMA)
    d = spark.createDataFrame(accounts, DIR_SCHEMA)
    return cleanse.silver_roster(r, NOW), cleanse.silver_credentials({"badge_feed_ars": c}, NOW), d


def test_golden_rows(spark):
    roster, creds, directory = _inputs(spark)
    gold = reconcile.master_status(roster, creds, directory, AS_OF).cache()
    assert tuple(gold.columns) == reconcile.GOLD_COLUMNS
    got = {}
    for row in gold.collect():
        got.setdefault(row["emplid"], []).append((row["Overall_Status"], row["Review_Notes"]))
    for case, rows, _, _, expected in CASES:
        key = int(rows[0][0])
        assert sorted(got[key]) == sorted(expected), f"case {case}"
    nulls = gold.where(F.col("emplid").isNull()).collect()
    assert [(r["Overall_Status"], r["Review_Notes"], r["is_duplicate_emplid"]) for r in nulls] == [
        ("Inactive", rules.NOTE_NO_RECORDS, 1)
    ] * 2
    case19 = gold.where(F.col("emplid") == 19).select("is_duplicate_emplid").distinct().collect()
    assert [r[0] for r in case19] == [0]


def test_row_count_law_and_invariants(spark):
    roster, creds, directory = _inputs(spark)
    gold = reconcile.master_status(roster, creds, directory, AS_OF)
    keyed_roster = roster.withColumn("k", reconcile.normalize_key(F.col("ID")))
    c = reconcile.keyed_credentials(creds).groupBy("emplid").count().withColumnRenamed("count", "c")
    d = reconcile.valid_directory_keys(directory).groupBy("emplid").count().withColumnRenamed("count", "d")
    expected = (
        keyed_roster.join(c, keyed_roster.k == c.emplid, "left")
        .join(d, keyed_roster.k == d.emplid, "left")
        .select(F.sum(F.greatest(F.coalesce("c", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("d", F.lit(1)), F.lit(1))))
        .first()[0]
    )
    assert gold.count() == expected
    assert gold.where(F.col("Overall_Status").isNull() | F.col("Review_Notes").isNull()).count() == 0
    assert gold.where(F.col("Review_Notes") == rules.NOTE_EXPIRED_ACTIVE_AD).count() == 0


def test_plan_has_no_python_or_cartesian(spark):
    roster, creds, directory = _inputs(spark)
    plan = reconcile.master_status(roster, creds, directory, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_directory_filter_reaches_the_scan(spark, data_dir):
    from rosterlink.plans import common

    gold = common.master_status(spark, str(data_dir / "sf0.001"))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(employeeid)" in plan
    assert "BatchEvalPython" not in plan and "Cartesian" not in plan
