"""Queries without a SQL statement, checked against brute force or a round trip."""

import datetime as dt

from pyspark.sql import functions as F

from rosterlink.operators import components, graph, reports
from rosterlink.operators.accounts import latest_accounts
from rosterlink.plans import common, jobs


def test_distinct_estimates_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    silver = common.silver_credentials(spark, folder)
    est = {r["mission_area"]: r["people_estimate"] for r in reports.approx_distinct_people(silver).collect()}
    keyed = silver.withColumn("k", reports.normalize_key(F.col("Employee_ID"))).where(F.col("k").isNotNull())
    exact = {r[0]: r[1] for r in keyed.groupBy("mission_area").agg(F.count_distinct("k")).collect()}
    for area, n in exact.items():
        assert abs(est[area] - n) <= 0.05 * n


def test_column_profile_exact_counts_and_estimates(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    roster = spark.read.parquet(f"{folder}/contractor_roster.parquet")
    prof = {r["column_name"]: r for r in reports.column_profile({"contractor_roster": roster}).collect()}
    for name in roster.columns:
        c = F.col(f"`{name}`")
        non_null, distinct = roster.agg(F.count(c), F.count_distinct(c)).first()
        assert prof[name]["non_null"] == non_null
        if distinct < 100:
            assert prof[name]["distinct_estimate"] == distinct
        else:
            assert abs(prof[name]["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_logon_quantiles_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    as_of = common.REPORT_DATE
    got = {r["AD_Account_Status"]: r for r in reports.logon_age_quantiles(common.directory(spark, folder), as_of).collect()}
    from rosterlink.operators import reconcile

    ages = (
        reconcile.keyed_directory(common.directory(spark, folder))
        .where(F.col("lastlogon").isNotNull() & (reports.utc_date(F.col("lastlogon")) >= F.lit(dt.date(2000, 1, 1))))
        .select("AD_Account_Status", F.datediff(F.lit(as_of), reports.utc_date(F.col("lastlogon"))).alias("age"))
        .collect()
    )
    by = {}
    for r in ages:
        by.setdefault(r[0], []).append(r[1])
    for status, values in by.items():
        values.sort()
        n = len(values)
        assert got[status]["accounts"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = got[status][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_components_match_union_find(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    nodes, edges = graph.identity_edges(
        common.silver_roster(spark, folder), common.silver_credentials(spark, folder), common.directory(spark, folder)
    )
    got = {r["node"]: r["component"] for r in components.connected_components(nodes, edges).collect()}
    parent = {r["node"]: r["node"] for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges.collect():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    assert got == expected


def test_latest_accounts_is_order_independent(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = common.directory(spark, folder)
    once = latest_accounts(None, rows)
    halves = rows.randomSplit([0.5, 0.5], seed=7)
    stepwise = latest_accounts(latest_accounts(None, halves[1]), halves[0])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, stepwise.collect()), key=repr)
    assert once.count() == rows.select("samaccountname").distinct().count()


def test_review_model_beats_majority_baseline(spark, data_dir):
    from rosterlink.operators.learn import holdout_accuracy, suggest_decisions

    folder = str(data_dir / "sf0.01")
    gold = jobs.gold_report(spark, folder)
    decisions = spark.read.parquet(f"{folder}/review_decisions.parquet")
    model, baseline = holdout_accuracy(gold, decisions)
    assert model >= baseline
    out = suggest_decisions(gold, decisions)
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert out.select("emplid").distinct().count() == out.count()
