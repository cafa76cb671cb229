"""Exports that were saved again without changed rows.

A file's fingerprint is its number of data rows and two sums of row hashes.  Sums
don't depend on order but do on how often a row occurs, and Spark adds them up
where the rows are.  So an earlier version is recognised after its file is gone,
from one small row that was kept of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("file_name", "rows", "sum_a", "sum_b")


def _total(hashed: Column) -> Column:
    """An exact sum of 64-bit hashes, which would overflow a long."""
    return F.sum(hashed.cast("decimal(20,0)"))


def file_fingerprints(cells: DataFrame) -> DataFrame:
    """(file_name, rows, sum_a, sum_b) of each file that has data rows and was read without error.

    `cells` is what the landing folder's readers return.  A data row has at least one
    value that isn't NULL; its cells count by column number, header and exact value.
    """
    bad = cells.where(F.col("error").isNotNull()).select("file_name").distinct()
    cell = ("col_no", "header", "value")
    rows = (
        cells.where(F.col("value").isNotNull()).join(bad, "file_name", "left_anti")
        .groupBy("file_name", "row_no")
        .agg(_total(F.xxhash64(F.lit("a"), *cell)).alias("a"), _total(F.xxhash64(F.lit("b"), *cell)).alias("b"))
    )
    return rows.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        _total(F.xxhash64(F.lit("a"), "a", "b")).alias("sum_a"), _total(F.xxhash64(F.lit("b"), "a", "b")).alias("sum_b"),
    )


def changed_content(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """(file_name, rows, change) from the fingerprints of landed files and of those last loaded.

    NEW if the file was never loaded, SKIP if both versions hold the same rows equally
    often, in whatever order, else MODIFIED.
    """
    before = loaded.select("file_name", F.struct("rows", "sum_a", "sum_b").alias("before"))
    return landed.join(before, "file_name", "left").select(
        "file_name", "rows",
        F.when(F.col("before").isNull(), "NEW")
        .when(F.col("before") == F.struct("rows", "sum_a", "sum_b"), "SKIP").otherwise("MODIFIED").alias("change"),
    )
