import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from rosterlink.functions.keys import key_class, key_text, normalize_key


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("12", 12),
        ("12.0", 12),
        (" 012 ", 12),
        ("12.9", 12),
        ("-3.5", -3),
        ("+7", 7),
        ("0", 0),
        ("5.", 5),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("3000000000", None),
        ("99999999999999999999999", None),
        ("x1", None),
        ("", None),
        ("1e5", None),
        ("n/a", None),
        ("\t12", None),
        (".5", None),
        (None, None),
    ],
)
def test_normalize_key(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(normalize_key(F.col("raw"))).first()[0] == expected


def test_key_text_renders_plain_digits(spark):
    df = spark.createDataFrame([(12345678.0,), (100329227.0,), (12.5,), (None,), (-4.0,)], "d double")
    got = [r[0] for r in df.select(key_text(F.col("d"), DoubleType())).collect()]
    assert got == ["12345678", "100329227", "12.5", None, "-4"]
    longs = spark.createDataFrame([(123,), (None,)], "v bigint")
    assert [r[0] for r in longs.select(key_text(F.col("v"), LongType())).collect()] == ["123", None]
    strs = spark.createDataFrame([(" 0123 ",)], "v string")
    assert strs.select(key_text(F.col("v"), StringType())).first()[0] == " 0123 "


@pytest.mark.parametrize(
    "raw, cls",
    [
        (None, "null"),
        ("   ", "blank"),
        ("", "blank"),
        ("x45", "malformed"),
        ("3000000000", "overflow"),
        (" 123 ", "padded"),
        ("123.0", "decimal"),
        ("0123", "leading_zero"),
        ("0", "clean"),
        ("123", "clean"),
    ],
)
def test_key_class(spark, raw, cls):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(key_class(F.col("raw"))).first()[0] == cls
