"""Unusual graphs, join keys, ids, file contents and names, and a refresh whose report is wrong."""

import datetime as dt

import pytest

from rosterlink.functions import rules
from rosterlink.functions.keys import normalize_key
from rosterlink.operators import components, skew
from rosterlink.plans import refresh
from rosterlink.sources import landing, parsers


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    cut = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    edges = [(i, i + 1) for i in range(1000)] + [(2000, 2001), (2001, 2000), (5, 5), (None, 3)]
    found = components.component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 1001)} | {(2001, 2000)}
    assert len(rounds) < 24


def test_scans_do_not_multiply_with_hot_keys(spark, scratch):
    spark.range(500).selectExpr("if(id % 2 = 0, null, id % 7) k", "id l").write.parquet(f"{scratch}/left")
    spark.range(500).selectExpr("id % 5 r", "id v").write.parquet(f"{scratch}/right")
    left, right = spark.read.parquet(f"{scratch}/left"), spark.read.parquet(f"{scratch}/right")
    joined = skew.skew_safe_left_join(left, right, "k", "r", hot_rows=10)
    plain = left.join(right, left.k == right.r, "left")
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") <= 4


@pytest.mark.parametrize("text, key", [("123\n", None), (" 0123 ", 123), ("12345678.0", 12345678), ("1.2E7", None)])
def test_only_plain_digits_make_a_key(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalize_key(df.t)).first()[0] == key


def test_expiry_needs_a_real_time_of_day(spark):
    texts = ["2026-06-15", "2026-06-15 23:59:59", "2026-06-15 99:99", "2026-06-15\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(rules.parse_expiry(df.t)).collect()] == [dt.date(2026, 6, 15)] * 2 + [None] * 2


def test_long_fields_and_lone_returns_stay_in_their_cells():
    long = "x" * 1_000_000
    found = {(r, c): v for r, c, _, v in parsers.csv_cells(f'a,b\n{long},one\rtwo\n"q\r",2\r\n'.encode())}
    assert found == {(1, 1): long, (1, 2): "one\rtwo", (2, 1): "q\r", (2, 2): "2"}


def test_file_names_are_listed_as_they_are(spark, tmp_path):
    names = {"a%20b.csv", "50% x.csv", "c d+e.CSV"}
    for name in names:
        (tmp_path / name).write_bytes(b"a\n1\n")
    assert {r["file_name"] for r in landing.file_manifest(spark, str(tmp_path)).collect()} == names
    assert {r["file_name"] for r in landing.read_folder(spark, str(tmp_path)).collect()} == names


def test_a_failed_check_keeps_the_old_gold_table(spark, data_dir, scratch, monkeypatch):
    from rosterlink.operators import reports
    from rosterlink.plans import common

    read = lambda name: spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
    names = {"database": "gate_bronze", "silver_database": "gate_silver", "gold_database": "gate_gold"}
    run = lambda now: refresh.refresh_all(
        spark, read("landed_files"), read("file_routes"), read("directory_accounts"), scratch, now, common.REPORT_DATE, **names
    )
    first = run(common.RUN_TIME)
    assert dict(first.dtypes)["Begin_Date"] == "date"
    before = first.select("empowhr_ingest_date").distinct().collect()

    def failing(checks):
        raise reports.QualityError("made to fail")

    monkeypatch.setattr(reports, "require_quality", failing)
    with pytest.raises(reports.QualityError):
        run(common.RUN_TIME + dt.timedelta(days=1))
    assert spark.table("gate_gold.master_status").select("empowhr_ingest_date").distinct().collect() == before
