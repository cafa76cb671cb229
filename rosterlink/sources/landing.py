"""The landing folder: listing, and reading exports into cells.

A landed file is one row `(file_name, content, ...)`, either from the
`binaryFile` source over a folder or from a table of the same shape.  The
reader decodes each file inside a Spark task with `mapInArrow`, so many
exports are parsed in parallel across executors and no file passes through
the driver.  Output is long-form cells; a file that cannot be read yields a
single row carrying the error, and never affects another file's rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.session import ship_package
from rosterlink.sources import parsers

CELL_SCHEMA = (
    "file_name string, row_no bigint, col_no int, header string, value string, error string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("row_no", pa.int64()),
        ("col_no", pa.int32()),
        ("header", pa.string()),
        ("value", pa.string()),
        ("error", pa.string()),
    ]
)

_BATCH_ROWS = 65_536


def suffix(file_name) -> F.Column:
    """Lower-cased suffix of a file name ('' when there is none)."""
    return F.lower(F.regexp_extract(file_name, r"(\.[^./]*)$", 1))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List one folder, not recursively: file_name, path, modified.

    Only metadata columns are selected, so the file contents are never read.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "modificationTime")
    )
    return listed.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modified"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files of a folder with their contents: path, file_name, modified, length, content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def _decode(name: str, content: bytes, header_row: int):
    kind = (name.rsplit(".", 1)[-1].lower() if "." in name else "")
    if kind == "xls":
        raise ValueError("legacy .xls workbooks are not supported")
    if kind == "xlsx":
        return parsers.workbook_cells(content, header_row)
    return parsers.csv_cells(content)


def _cells_of_batches(batches, header_row: int):
    out = {k: [] for k in _ARROW_SCHEMA.names}

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        for name, value in zip(batch.column("file_name"), batch.column("content")):
            name, content = name.as_py(), value.as_py()
            error = None
            try:
                # A first pass finds out whether the whole file is readable, so that
                # its cells needn't be held until that is known.
                for _ in _decode(name, content, header_row):
                    pass
                cells = _decode(name, content, header_row)
            except Exception as exc:
                cells, error = [(None, None, None, None)], f"{type(exc).__name__}: {exc}"
            for row_no, col_no, header, value in cells:
                out["file_name"].append(name)
                out["row_no"].append(row_no)
                out["col_no"].append(col_no)
                out["header"].append(header)
                out["value"].append(value)
                out["error"].append(error)
                if len(out["file_name"]) >= _BATCH_ROWS:
                    yield flush()
    if out["file_name"]:
        yield flush()


def read_landed(landed: DataFrame, header_row: int = 0) -> DataFrame:
    """Cells of every landed file, the reader picked by suffix.

    `.xlsx` is read as a workbook (first sheet, header on row header_row+1),
    `.xls` fails as unsupported, and every other suffix is read as CSV.
    """
    ship_package(landed.sparkSession)
    # Files that lie together in one split are parsed by different tasks.
    files = landed.select("file_name", "content").repartition("file_name")
    return files.mapInArrow(lambda it: _cells_of_batches(it, header_row), CELL_SCHEMA)


def store_cells(cells: DataFrame, path: str) -> DataFrame:
    """Cells written once, and read back with the file also as `source_file`.

    Each file has a folder of its own, so a filter on `source_file` reads no
    other file's cells.
    """
    cells.withColumn("source_file", F.col("file_name")).write.mode("overwrite").partitionBy("source_file").parquet(path)
    return cells.sparkSession.read.schema(f"{CELL_SCHEMA}, source_file string").parquet(path)


def csv_scan(landed: DataFrame) -> DataFrame:
    """Cells of the landed CSV and text exports (suffix .csv or .txt, any case)."""
    picked = landed.where(suffix(F.col("file_name")).isin(".csv", ".txt"))
    return read_landed(picked).where(F.col("error").isNull()).drop("error")


def workbook_scan(landed: DataFrame, header_row: int = 0) -> DataFrame:
    """Cells of the first sheet of every landed .xlsx workbook, errors logged per file."""
    picked = landed.where(suffix(F.col("file_name")) == ".xlsx")
    return read_landed(picked, header_row)
