"""Reading input tables and writing table snapshots.

Inputs are Parquet datasets named after the table inside one folder.  Output
tables are external Parquet tables in the session catalog: each snapshot is
written to its own folder and the catalog entry is pointed at it afterwards,
so a failed write never damages the snapshot readers currently see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    ByteType,
    StructType,
)

CREDENTIAL_FEEDS = ("badge_feed_ars", "badge_feed_ers", "badge_feed_nass", "badge_feed_nifa")
ROSTER = "contractor_roster"
DIRECTORY = "directory_accounts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` opens, or None if its path doesn't exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, in whatever store Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when the dataset can be opened (schema only, no data read)."""
    try:
        spark.read.parquet(table_path(folder, name)).schema
        return True
    except Exception:
        return False


def scan_existing(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Open the named tables that exist and are readable; skip the others."""
    found = {}
    for name in names:
        if table_exists(spark, folder, name):
            found[name] = read_table(spark, folder, name)
    return found


_WIDENS = {
    ByteType: 0,
    ShortType: 1,
    IntegerType: 2,
    LongType: 3,
    FloatType: 4,
    DoubleType: 5,
}


def _compatible(old: DataType, new: DataType) -> bool:
    """Whether values of `new` can be stored in a column of type `old` without loss."""
    if old == new or isinstance(new, NullType):
        return True
    ro, rn = _WIDENS.get(type(old)), _WIDENS.get(type(new))
    return ro is not None and rn is not None and rn <= ro


def merge_schema(old: StructType | None, new_df: DataFrame) -> DataFrame:
    """Align a new snapshot to an older schema: old columns first, then new ones.

    Columns only in the old schema come back as typed NULLs; a column present
    in both with an incompatible type raises, so the caller keeps the old data.
    """
    if old is None:
        return new_df
    new_types = {f.name: f.dataType for f in new_df.schema.fields}
    cols = []
    for field in old.fields:
        if field.name in new_types:
            if not _compatible(field.dataType, new_types[field.name]):
                raise ValueError(
                    f"column {field.name!r} changes type from "
                    f"{field.dataType.simpleString()} to {new_types[field.name].simpleString()}"
                )
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    old_names = {f.name for f in old.fields}
    cols += [F.col(f"`{n}`") for n in new_df.columns if n not in old_names]
    return new_df.select(*cols)


def current_schema(spark: SparkSession, table: str) -> StructType | None:
    if spark.catalog.tableExists(table):
        return spark.table(table).schema
    return None


def overwrite_snapshot(
    spark: SparkSession, df: DataFrame, table: str, root: str, version: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace a catalog table's rows with `df`, merging its schema into the old one.

    The snapshot goes to `<root>/<table>/<version>`; only after that write
    commits is the catalog entry re-pointed, so a failure leaves the previous
    snapshot readable.  So does `check`, which gets the written rows, if it
    raises an error.  Returns the table as now stored.
    """
    merged = merge_schema(current_schema(spark, table), df)
    version = version or uuid.uuid4().hex
    location = f"{root.rstrip('/')}/{table.replace('.', '/')}/{version}"
    merged.write.mode("overwrite").parquet(location)
    if check is not None:
        check(spark.read.parquet(location))
    register_table(spark, table, location)
    return spark.table(table)


def register_table(spark: SparkSession, table: str, location: str) -> None:
    """Point a catalog name at a written Parquet folder (external table).

    An existing entry is changed in place, so its readers always find a table.
    Columns that only the new folder has are added to it first.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    quoted = ".".join(f"`{p}`" for p in table.split("."))
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
        return
    old = set(spark.table(table).columns)
    added = [f for f in spark.read.parquet(location).schema.fields if f.name not in old]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quoted} ADD COLUMNS ({columns})")
    spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
