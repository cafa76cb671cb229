"""Reports over successive exports; all files are made up for the tests."""

import datetime as dt

import pytest

from rosterlink.operators import history

DAY = [dt.datetime(2026, 1, n, 8) for n in range(1, 9)]
FILES = [
    ("people a.csv", DAY[1], b"ID,Contract Status,Old\n1,A,x\n2,A,x\n02, I ,\nx,A,\n"),
    ("people b.csv", DAY[2], b"ID,Contract Status,New #\n1,A,y\n3,,y\n,,\n"),
    ("people c.xlsx", DAY[3], b"PK damaged"),
    ("people d.csv", DAY[4], b"ID,Contract Status\n"),
    ("PEOPLE e.csv", DAY[5], b"ID,Contract Status\n1,A\n2,A\n2,A\n"),
    ("cards.csv", DAY[0], b"Employee ID,Current Issuance Status\n1.0,ACTIVE\n"),
    ("unrouted.csv", DAY[0], b"ID\n1\n"),
]
ROUTES = [(1, "people", history.ROSTER_TABLE), (2, "cards", "cards")]


@pytest.fixture()
def snapshots(spark, scratch):
    landed = spark.createDataFrame([(f"/in/{n}", n, m, c) for n, m, c in FILES], "path string, file_name string, modified timestamp, content binary")
    routes = spark.createDataFrame(ROUTES, "priority int, pattern string, table_name string")
    return history.landed_snapshots(landed, routes, f"{scratch}/cells")


def test_exports_are_compared_with_the_one_before(snapshots):
    found = {r["file_name"]: tuple(r)[4:] for r in history.export_health(*snapshots).collect()}
    assert found == {
        "cards.csv": (1, 1, None, None, None, None, None, None),
        "people a.csv": (4, 2, None, None, None, None, None, None),
        "people b.csv": (2, 2, "/in/people a.csv", 4, 1, 1, ["Old"], ["New_#"]),
        "PEOPLE e.csv": (3, 2, "/in/people b.csv", 2, 1, 1, ["New_#"], []),
    }


def test_history_has_a_row_for_each_run(snapshots):
    found = sorted(tuple(r) for r in history.status_history(snapshots[0], snapshots[2]).collect())
    roster = history.ROSTER_TABLE
    assert found == [
        ("cards", 1, 1, ["ACTIVE"], DAY[0], None),
        (roster, 1, 1, ["A"], DAY[1], None),
        (roster, 2, 1, ["A", "I"], DAY[1], DAY[2]),
        (roster, 2, 2, ["A"], DAY[5], None),
        (roster, 3, 1, [], DAY[2], DAY[5]),
    ]


def test_reports_read_stored_rows_instead_of_cells(snapshots):
    assert all("/rows/part" in file for file in snapshots[2].inputFiles())
    people = history.status_history(snapshots[0], snapshots[2])
    assert not [file for file in people.inputFiles() if "/cells/part" in file]


def test_people_are_compared_in_tasks_of_bounded_rows(snapshots, monkeypatch):
    monkeypatch.setattr(history, "FILE_ROWS", 3)
    seen = history._appearances(snapshots[0], snapshots[2])
    assert seen.rdd.getNumPartitions() == snapshots[2].count() // 3 + 1 == 4


def test_accounts_are_not_repeated_for_each_day(spark, snapshots):
    accounts = spark.createDataFrame(
        [("1", None, None, DAY[0]), ("1", None, "Disabled", DAY[4])],
        "employeeid string, description string, accountdisabled string, ingest_date timestamp",
    )
    trend = history.status_trend(snapshots[0], snapshots[2], accounts)
    plan = trend._jdf.queryExecution().optimizedPlan().toString()
    # Only exports are joined with the days on which they were in force.
    assert sum("Join" in line and "<=" in line for line in plan.splitlines()) == 1
    # No contract has an expiry, so all need review; the last day has a second account of person 1.
    assert {r["day"]: (r["rows"], r["people"]) for r in trend.collect()} == {
        DAY[1].date(): (4, 2), DAY[2].date(): (2, 2), DAY[5].date(): (4, 2)
    }
