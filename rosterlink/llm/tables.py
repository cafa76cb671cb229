"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.session import work_dir

# So many ids are sent to every task at most: some 30 MB.
MOST_SENT = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, by: str | None = None, compression: str = "snappy") -> DataFrame:
    """`df` written once to the shared work folder and read back, in a folder for each value of `by`.

    Later steps neither repeat its work nor depend on the executors that did
    it, and Spark knows the exact size of what it reads when it plans joins.
    """
    path = f"{work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path, partitionBy=by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within, each finished job's shuffle files go at once, for operators that run many jobs in a row."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id isn't among the distinct, stored `ids.doc_id`.

    Up to MOST_SENT ids are sent to the tasks, so that no text is moved; with
    more, Spark chooses the join.  Rows without an id can't be named and stay.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, "doc_id", "left_anti")
