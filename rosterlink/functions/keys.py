"""Employee-id handling shared by every source.

Ids arrive as integers, doubles and free text (`123`, `123.0`, ` 0123 `,
`x45`, `3000000000`).  All joins use one 32-bit integer key derived by the
same rule, so `'012'`, `'12.0'` and `12` meet in the same shuffle partition.
Everything here is a Column expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

# An optional sign, digits, then an optional fraction, and nothing after (\z, as $ would
# let a line break pass); group 1 is the integer part.
KEY_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"

# Outer U+0020 spaces only; tabs and no-break spaces are part of the value.
_OUTER_SPACES = r"^ +| +$"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's `trim` semantics)."""
    return F.trim(col)


def normalize_key(raw: Column) -> Column:
    """Map a raw id (as text) to the 32-bit integer join key.

    Outer spaces are dropped; the rest must be a sign, digits and an optional
    fraction, which is truncated.  Anything else, and any integer outside the
    32-bit range, gives NULL.  `try_cast` keeps this safe under ANSI mode.
    """
    text = strip_spaces(raw.cast("string"))
    return F.regexp_extract(text, KEY_PATTERN, 1).try_cast("int")


def _plain_double_text(d: Column) -> Column:
    """Render a double without exponent: whole values as digits, others as decimals."""
    whole = F.format_string("%.0f", d)
    fraction = F.regexp_replace(
        d.try_cast(DecimalType(38, 18)).cast("string"), r"\.?0+$", ""
    )
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), d.cast("string"))
        .when(d == F.floor(d), whole)
        .otherwise(fraction)
    )


def key_text(col: Column, data_type: DataType) -> Column:
    """Write an id column of any type as text the way the silver layer stores it.

    Integers become plain digits; whole doubles lose their fraction and never
    use an exponent (`12345678.0` gives `'12345678'`); strings are unchanged.
    """
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return col.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        return _plain_double_text(col.cast("double"))
    if isinstance(data_type, DecimalType):
        return _plain_double_text(col.cast("double"))
    return col.cast("string")


def key_class(raw: Column) -> Column:
    """Classify how a raw id is written, first matching class wins.

    null, blank, malformed, overflow, padded, decimal, leading_zero, clean.
    """
    text = strip_spaces(raw)
    digits = F.regexp_extract(text, KEY_PATTERN, 1)
    unsigned = F.regexp_replace(digits, r"^[+-]", "")
    return (
        F.when(raw.isNull(), "null")
        .when(text == "", "blank")
        .when(~text.rlike(KEY_PATTERN), "malformed")
        .when(digits.try_cast("int").isNull(), "overflow")
        .when(text != raw, "padded")
        .when(text.contains("."), "decimal")
        .when((F.length(unsigned) > 1) & unsigned.startswith("0"), "leading_zero")
        .otherwise("clean")
    )
