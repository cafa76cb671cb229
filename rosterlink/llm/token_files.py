"""Token ids of a corpus as Parquet files in document order.

Each row holds a document's ids as a list beside its id, length and position.
Ids are delta-encoded; small pages and their indexes let a reader fetch single
documents, or the lengths alone, without decoding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlink.llm.tokens import encoder
from rosterlink.session import ship_package

# Row groups of 64 MB, pages of 256 KB; lists without a dictionary are delta-encoded.
LAYOUT = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def _encoded(tokenizer: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in source:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids = [x + end for x in encode(rows.column(1).to_pylist())]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(before + ends[:-1]),
                     pa.array(np.diff(ends)), lists],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    return batches


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Writes every document's ids, closed with `end_id`, in ascending order of `doc_id`.

    Files follow each other in name order.  NULL texts count as empty, rows
    without an id come first, and repeated ids stay next to each other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    (
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_encoded(tokenizer, end_id), "doc_id long, part long, start_in_part long, n_tokens long, ids array<int>")
        .write.options(**LAYOUT).parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); start counts the ids of all documents before."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote: few, whatever the corpus holds.
    before = totals.select(
        "part",
        F.coalesce(
            F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
    )
    return files.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def _checksums(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        lists = batch.column(3)
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """`read_token_files` with an unsigned CRC-32 of the ids (as 32-bit integers) in their place."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
