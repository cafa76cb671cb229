"""LEFT equi-joins that stay balanced whatever keys hold a large share of either side.

Adaptive execution can't split a key that is hot on the right of a LEFT join
(a placeholder id that a tenth of all directory accounts share), nor left rows
without a key, which all meet in one task.  So every join also has a salt:

* right rows of a hot key are spread over one salt per `hot_rows` rows, and the
  left rows of that key are repeated once per salt;
* left rows without a key get a salt each, as they match nothing anyway;
* all other rows have salt 0.

A repeated left row that finds nothing under one of its salts is dropped, as its
key has right rows under another.  The result equals the plain LEFT join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Right-side rows per salt of a hot key (about one task's worth).
HOT_ROWS = 200_000
# The most frequent keys that are salted.  Any other key has fewer than one in so many
# rows, which is no skew; so the list that is broadcast has a fixed bound.
MOST_KEYS = 10_000
# Left rows without a key are spread over so many salts.
NULL_SALTS = 4096


def hot_keys(right: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(_hot, _salts) for the most frequent keys of more than `hot_rows` rows."""
    return (
        right.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_hot"))
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > hot_rows)
        .orderBy(F.desc("_n"), "_hot")
        .limit(MOST_KEYS)
        .select("_hot", F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """`left LEFT JOIN right ON left_key = right_key`; the column names of the sides differ."""
    hot = F.broadcast(hot_keys(right, right_key, hot_rows))
    row = lambda df: F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    salted_right = right.join(hot, F.col(right_key) == F.col("_hot"), "left").select(
        *[F.col(f"`{c}`") for c in right.columns],
        F.coalesce(F.pmod(row(right), F.col("_salts")).cast("int"), F.lit(0)).alias("_right_salt"),
    )
    salts = (
        F.when(F.col(left_key).isNull(), F.array(F.pmod(row(left), F.lit(NULL_SALTS)).cast("int")))
        .when(F.col("_salts").isNull(), F.array(F.lit(0)))
        .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    salted_left = left.join(hot, F.col(left_key) == F.col("_hot"), "left").select(
        *[F.col(f"`{c}`") for c in left.columns],
        F.col("_salts").isNotNull().alias("_repeated"),
        F.explode(salts).alias("_left_salt"),
    )
    joined = salted_left.join(
        salted_right, (F.col(left_key) == F.col(right_key)) & (F.col("_left_salt") == F.col("_right_salt")), "left"
    )
    return joined.where(~F.col("_repeated") | F.col("_right_salt").isNotNull()).drop(
        "_repeated", "_left_salt", "_right_salt"
    )
