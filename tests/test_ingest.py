"""Multi-run ingest scenarios, snapshot overwrites and the credential union."""

import datetime as dt

import pytest

from rosterlink.operators import cleanse, ingest
from rosterlink.sources import tables
from rosterlink.sources.audit import read_audit_log

ROUTES = [(1, "Feed A", "table_a"), (2, "feed b", "table_b")]
T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def _landed(spark, versions):
    rows = []
    for name, (modified, content) in versions.items():
        rows.append((f"/landing/{name}", name, modified, len(content), content))
    return spark.createDataFrame(rows, "path string, file_name string, modified timestamp, length bigint, content binary")


def test_overwrite_snapshot_keeps_old_columns(spark, scratch):
    first = spark.createDataFrame([(1, "x")], "a bigint, b string")
    second = spark.createDataFrame([(2, "y"), (2, "y")], "a int, c string")
    tables.overwrite_snapshot(spark, first, "snap.t", scratch)
    stored = tables.overwrite_snapshot(spark, second, "snap.t", scratch)
    assert stored.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in stored.collect()) == [(2, None, "y"), (2, None, "y")]
    with pytest.raises(ValueError):
        tables.overwrite_snapshot(spark, spark.createDataFrame([("z",)], "a string"), "snap.t", scratch)
    assert spark.table("snap.t").count() == 2


def test_union_feeds_aligns_drifting_schemas(spark):
    ars = spark.createDataFrame([(12345678, " Doe ", "A@X", None)], "Employee_ID bigint, Last_Name string, UPN string, Card_Expiry date")
    ers = spark.createDataFrame([("Roe", 12345678.0)], "Last_Name string, Employee_ID double")
    nass = spark.createDataFrame([("x1", None), (None, None)], "Employee_ID string, Last_Name string")
    silver = cleanse.silver_credentials(
        {"badge_feed_ars": ars, "badge_feed_ers": ers, "badge_feed_nass": nass}, T0
    )
    assert silver.columns == ["Employee_ID", "Last_Name", "UPN", "Card_Expiry", "mission_area", "ingest_date"]
    rows = sorted((r["mission_area"], r["Employee_ID"], r["Last_Name"], r["UPN"]) for r in silver.collect())
    assert rows == [("ARS", "12345678", "Doe", "A@X"), ("ERS", "12345678", "Roe", None), ("NASS", "x1", None, None)]
    assert dict(silver.dtypes)["Card_Expiry"] == "date"
    assert cleanse.silver_credentials({}, T0) is None


def test_route_first_match_ignoring_case(spark):
    routes = spark.createDataFrame(ROUTES + [(0, "a x", "first")], "priority int, pattern string, table_name string")
    files = spark.createDataFrame([("FEED A X.csv",), ("nothing",)], "file_name string")
    got = {r["file_name"]: (r["table_name"], r["priority"]) for r in ingest.route_files(files, routes).collect()}
    assert got == {"FEED A X.csv": ("first", 0), "nothing": (None, None)}
