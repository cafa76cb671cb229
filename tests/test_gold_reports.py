"""Reports over the gold table, on rows made up for the tests with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlink.operators import reconcile, reports
from rosterlink.plans.exports import export_review_files, read_area

AS_OF = dt.date(2026, 6, 15)
AT = dt.datetime(2026, 6, 1, 7, 30, 15, 123456)
TYPES = {
    "emplid": "int", "Begin_Date": "date", "Expire_Date": "date", "ad_last_logon": "timestamp",
    "ad_last_modified": "timestamp", "missing_usaccess": "int", "missing_ad": "int", "is_duplicate_emplid": "int",
    "empowhr_duplicate_count": "bigint", "empowhr_ingest_date": "timestamp", "usaccess_ingest_date": "timestamp",
    "ad_ingest_date": "timestamp",
}


def gold(spark, rows):
    """Gold rows from (emplid, area, credential, overall, note, account, last logon), other columns filled in."""
    schema = ", ".join(f"`{c}` {TYPES.get(c, 'string')}" for c in reconcile.GOLD_COLUMNS)
    named = ("emplid", "mission_area", "PIV_Status", "Overall_Status", "Review_Notes", "samaccountname", "ad_last_logon")
    fixed = {"missing_usaccess": 0, "missing_ad": 0, "is_duplicate_emplid": 0, "empowhr_duplicate_count": 1, "empowhr_ingest_date": AT}
    made = [fixed | dict(zip(named, row, strict=True)) for row in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in reconcile.GOLD_COLUMNS) for r in made], schema)


ROWS = [
    (1, "ARS", "Active", "Active", "", "a1", dt.datetime(2026, 6, 1)),
    (1, "ERS", "Terminated", "Likely Inactive", "", "a1", dt.datetime(2026, 6, 1)),
    (2, "ARS", "Suspended", "Needs Review", "PIV suspended, AD active", "a2", None),
    (2, "ARS", "Suspended", "Needs Review", "PIV suspended, AD active", "a2", None),
    (2, "ARS", "Active", "Active", "", "a2", None),
    (3, None, None, "Needs Review", "Active in AD, no PIV record", "a3", dt.datetime(2026, 1, 1)),
    (4, "ARS", "Active", "Active", "", "a4", dt.datetime(2026, 3, 16)),
    (4, "ARS", "Active", "Active", "", "b4", dt.datetime(2026, 3, 17, 23, 59)),
    (None, None, None, "Inactive", "No USAccess or AD record found", None, None),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_summary_and_rollup(spark):
    report = gold(spark, ROWS)
    assert rows_of(reports.status_summary(report)) == sorted([
        ("ARS", "Active", 4, 3), ("ERS", "Likely Inactive", 1, 1), ("ARS", "Needs Review", 2, 1),
        (None, "Needs Review", 1, 1), (None, "Inactive", 1, 0),
    ], key=repr)
    rollup = reports.status_rollup(report)
    assert rows_of(rollup.where("level < 2").drop("level")) == sorted([
        (None, None, None, 9), (None, None, "Active", 4), (None, None, "Likely Inactive", 1),
        (None, None, "Needs Review", 3), (None, None, "Inactive", 1),
    ], key=repr)
    assert rows_of(rollup.where("level = 3 and Overall_Status = 'Needs Review'")) == sorted([
        (3, "ARS", "Suspended", "Needs Review", 2), (3, None, None, "Needs Review", 1),
    ], key=repr)


def test_reports_by_person(spark):
    report = gold(spark, ROWS)
    assert rows_of(reports.person_review_queue(report)) == [
        (2, ["Active", "Needs Review"], ["PIV suspended, AD active"], 3),
        (3, ["Needs Review"], ["Active in AD, no PIV record"], 1),
    ]
    assert rows_of(reports.conflicting_statuses(report)) == [
        (1, ["Active", "Likely Inactive"], 2), (2, ["Active", "Needs Review"], 3),
    ]
    assert rows_of(reports.stale_logons(report, AS_OF)) == [
        (2, "a2", None, None), (4, "a4", dt.datetime(2026, 3, 16), 91),
    ]


def test_outcomes_by_note_use_the_latest_decision(spark):
    decisions = spark.createDataFrame(
        [(2, AT, "r", "keep_active", None), (2, AT + dt.timedelta(days=1), "r", "remove_access", None), (3, AT, "r", "fix_record", "")],
        "emplid bigint, decided_at timestamp, reviewer string, decision string, comment string",
    )
    assert rows_of(reports.review_outcome_by_note(gold(spark, ROWS), decisions)) == [
        ("", "remove_access", 1), ("Active in AD, no PIV record", "fix_record", 1), ("PIV suspended, AD active", "remove_access", 1),
    ]


def test_decisions_without_effect_are_open(spark):
    report = gold(spark, [*ROWS, ROWS[0]]).withColumns({
        "EmpowHR_Status": F.when(F.col("emplid") < 3, "Active").otherwise("Inactive"),
        "AD_Account_Status": F.when(F.col("samaccountname").isin("a1", "a3", "b4"), "Active").otherwise("Disabled"),
    })
    later = AT + dt.timedelta(hours=1)
    decisions = spark.createDataFrame(
        [(1, AT, "keep_active"), (1, later, "remove_access"), (2, AT, "extend_contract"), (3, AT, "extend_contract"),
         (4, AT, "remove_access"), (4, later, "fix_record"), (9, AT, "remove_access")],
        "emplid bigint, decided_at timestamp, decision string",
    )
    assert rows_of(reports.open_decisions(report, decisions)) == [
        (1, "remove_access", later, ["a1"], ["ARS"]), (3, "extend_contract", AT, ["a3"], []),
    ]


def test_status_changes_lists_people_who_differ(spark):
    rows = [
        (1, "A", dt.date(2026, 4, 1), "Active", "Active"),  # runs out in between
        (1, "A", dt.date(2027, 1, 1), "Active", "Active"),
        (2, "A", dt.date(2026, 4, 1), "Terminated", "Active"),
        (3, "I", dt.date(2027, 1, 1), "Active", "Active"),
        (None, "A", dt.date(2026, 4, 1), "Active", "Active"),
    ]
    matched = spark.createDataFrame(
        [(*r, None, 0, 0) for r in rows],
        "emplid int, Contract_Status string, expire_on date, PIV_Status string, AD_Account_Status string, "
        "ad_description string, missing_usaccess int, missing_ad int",
    )
    assert rows_of(reports.status_changes(matched, dt.date(2026, 3, 1), AS_OF)) == [
        (1, ["Active"], ["Active", "Needs Review"]), (2, ["Likely Inactive"], ["Needs Review"]),
    ]


def test_exports_give_back_every_value(spark, scratch):
    report = gold(spark, ROWS).withColumns({
        "ad_description": F.when(F.col("emplid") == 2, ' two\r\nlines, "quoted" ').otherwise(""),
        "Last_Name": F.lit("  é "), "First_Name": F.lit(None).cast("string"), "Begin_Date": F.lit(AS_OF),
    })
    counts = {r["mission_area"]: r["rows"] for r in export_review_files(report, f"{scratch}/out").collect()}
    assert counts == {"ARS": 2, None: 1}
    for area in counts:
        expected = report.where((F.col("Overall_Status") == "Needs Review") & F.col("mission_area").eqNullSafe(area))
        assert rows_of(read_area(spark, f"{scratch}/out", area, report.schema)) == rows_of(expected)


def test_a_failed_check_is_an_error(spark):
    roster = spark.createDataFrame([("1",), ("2",)], "ID string")
    creds = spark.createDataFrame([], "Employee_ID string, Current_Issuance_Status string")
    directory = spark.createDataFrame([], "employeeid string, accountdisabled string")
    good = reports.gold_quality_checks(gold(spark, ROWS[:2]), roster, creds, directory)
    assert reports.require_quality(good).count() == 5
    short = reports.gold_quality_checks(gold(spark, ROWS[:1]), roster, creds, directory)
    with pytest.raises(reports.QualityError, match="row_count_law"):
        reports.require_quality(short)
