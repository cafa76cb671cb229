"""The salted LEFT join returns exactly the plain LEFT join's rows."""

from collections import Counter

from pyspark.sql import functions as F

from rosterlink.operators import reconcile
from rosterlink.operators.skew import skew_safe_left_join
from rosterlink.plans import common


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(0, "a"), (0, "a"), (1, "b"), (2, "c"), (None, "d"), (7, "e")], "k int, lv string"
    )
    # Key 0 is hot (including exact repeats); key 7 has no right rows.
    right = spark.createDataFrame(
        [(0, "x")] * 5 + [(0, f"y{i}") for i in range(9)] + [(1, "z"), (2, "w"), (2, "w"), (None, "n")],
        "rk int, rv string",
    )
    plain = left.join(right, F.col("k") == F.col("rk"), "left")
    salted = skew_safe_left_join(left, right, "k", "rk", hot_rows=3)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)


def test_gold_report_is_the_same_with_salting(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    roster = common.silver_roster(spark, folder)
    creds = common.silver_credentials(spark, folder)
    directory = common.directory(spark, folder)
    plain = reconcile.master_status(roster, creds, directory, common.REPORT_DATE)
    salted = reconcile.master_status(roster, creds, directory, common.REPORT_DATE, hot_rows=2)
    assert _rows(salted) == _rows(plain)
