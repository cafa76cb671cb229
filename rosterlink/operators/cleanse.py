"""Bronze to silver: narrow, shuffle-free DataFrame chains.

The roster keeps an allow-list of columns; the four credential feeds, whose
column order, presence and types drift, are unioned by name.  Both trim
string values, drop all-NULL rows and stamp the refresh time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from rosterlink.functions.keys import key_text
from rosterlink.functions.rules import parse_expiry

# Roster columns carried to silver; the account number appears under either name.
ROSTER_COLUMNS = (
    "ID",
    "Account_#",
    "Account_No",
    "Contract_Status",
    "Begin_Date",
    "Expire_Date",
    "Justify",
    "Description",
)
# Id columns are text in silver whatever type an export's digits were given, so
# that all of them reach the key rule in plain digits.
ID_COLUMNS = ("ID", "Employee_ID")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def now_literal(now) -> Column:
    if isinstance(now, Column):
        return now
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now).cast("timestamp")


def select_available(df: DataFrame, wanted) -> DataFrame:
    """Keep allow-listed columns that exist, in list order; an empty list keeps all."""
    if not wanted:
        return df
    present = set(df.columns)
    return df.select(*[_q(c) for c in wanted if c in present])


def trim_strings(df: DataFrame) -> DataFrame:
    """Remove outer U+0020 spaces from every string column in one projection."""
    trimmed = {
        f.name: F.trim(_q(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(trimmed) if trimmed else df


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is NULL (or NaN); an empty string is a value."""
    present = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            present.append(c.isNotNull() & ~F.isnan(c))
        else:
            present.append(c.isNotNull())
    if not present:
        return df
    return df.where(reduce(lambda a, b: a | b, present))


def ids_as_text(df: DataFrame) -> DataFrame:
    """The id columns as text: 12345678.0 becomes '12345678'."""
    typed = {f.name: key_text(_q(f.name), f.dataType) for f in df.schema.fields if f.name in ID_COLUMNS}
    return df.withColumns(typed) if typed else df


def silver_roster(bronze: DataFrame, now=None, wanted=ROSTER_COLUMNS, trim: bool = True) -> DataFrame:
    """Roster silver: allow-listed columns, trimmed, all-NULL rows dropped, stamped.

    A begin date that an export wrote as ISO text becomes a date.
    """
    df = ids_as_text(select_available(bronze, wanted))
    if trim:
        df = trim_strings(df)
    df = drop_empty_rows(df)
    if dict(df.dtypes).get("Begin_Date") == "string":
        df = df.withColumn("Begin_Date", parse_expiry(F.col("Begin_Date")))
    return df.withColumn("ingest_date", now_literal(now))


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def union_type(types: list[DataType]) -> DataType:
    """The type a column takes in the union: shared type, DOUBLE for mixed numbers, else STRING."""
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return types[0]
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL) for t in types):
        if all(isinstance(t, _INTEGRAL) for t in types):
            return LongType()
        return DoubleType()
    return StringType()


def _as_type(col: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return col
    if isinstance(target, StringType):
        return key_text(col, source)
    return col.cast(target)


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL by column name; absent columns are NULL; conflicting types widen.

    Column order follows the first feed, then columns first seen in later feeds.
    """
    frames = list(feeds.values())
    order: list[str] = []
    types: dict[str, list[DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = []
            types[f.name].append(f.dataType)
    target = {name: union_type(ts) for name, ts in types.items()}
    aligned = []
    for df in frames:
        have = {f.name: f.dataType for f in df.schema.fields}
        aligned.append(
            df.select(
                *[
                    (
                        _as_type(_q(n), have[n], target[n])
                        if n in have
                        else F.lit(None).cast(target[n])
                    ).alias(n)
                    for n in order
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), aligned)


def feed_area(table: str) -> str:
    """Mission area tag from a feed table name: its upper-cased last segment."""
    return table.rsplit("_", 1)[-1].upper()


def silver_credentials(feeds: dict[str, DataFrame], now=None, trim: bool = True) -> DataFrame | None:
    """Credential silver: per-feed all-NULL rows dropped, tagged, unioned, trimmed, stamped.

    Returns None when no feed exists, so callers leave the previous table alone.
    """
    if not feeds:
        return None
    tagged = {
        name: ids_as_text(drop_empty_rows(df)).withColumn("mission_area", F.lit(feed_area(name)))
        for name, df in feeds.items()
    }
    combined = union_feeds(tagged)
    if trim:
        combined = trim_strings(combined)
    return combined.withColumn("ingest_date", now_literal(now))


def feed_schema_drift(spark, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per column name: its type in each feed and the union type (schema only)."""
    areas = {feed_area(n): df.schema for n, df in feeds.items()}
    names: list[str] = []
    for schema in areas.values():
        for f in schema.fields:
            if f.name not in names:
                names.append(f.name)
    rows = []
    for name in names:
        per = {}
        for area, schema in areas.items():
            per[area] = next((f.dataType for f in schema.fields if f.name == name), None)
        present = [t for t in per.values() if t is not None]
        rows.append(
            (
                name,
                per.get("ARS") and per["ARS"].simpleString(),
                per.get("ERS") and per["ERS"].simpleString(),
                per.get("NASS") and per["NASS"].simpleString(),
                per.get("NIFA") and per["NIFA"].simpleString(),
                len(present),
                union_type(present).simpleString(),
            )
        )
    return spark.createDataFrame(
        rows,
        "column_name string, ars_type string, ers_type string, nass_type string, "
        "nifa_type string, feeds int, union_type string",
    )
