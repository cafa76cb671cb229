"""CSV exports of any size, read from chunks of bytes that were cut anywhere.

Whether a line break ends a record depends on all quotes before it, so a chunk
alone doesn't show where its records begin.  Each chunk therefore works out where
it would end for every way in which it could start.  Chained in order, these few
numbers per chunk give its true start.  Then every chunk gives away its complete
records as one block, and the pieces of each record that a cut went through are
put together to another.  So a task never holds more than a chunk and a record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.session import cut_lineage, ship_package
from rosterlink.sources.parsers import csv_records, record_cells

# Where a cut can fall: before a record, before a field, in an unquoted or quoted field, behind a
# quote in a quoted field (its end, or the first of two), behind a CR that may belong to a line break,
# in something malformed, and before the file's byte-order mark or within it.
RECORD, FIELD, PLAIN, QUOTED, QUOTE, PLAIN_CR, QUOTE_CR, BROKEN, MARK, MARK_1, MARK_2 = STATES = range(11)
_MARK = b"\xef\xbb\xbf"

_IN_QUOTES = rb'[^"]*+(?:""[^"]*+)*+'
_FIELD = rb'(?:"' + _IN_QUOTES + rb'"|[^",\n][^,\n]*+|)'
_RECORD = _FIELD + rb"(?:," + _FIELD + rb")*+\r?\n"
_REST_OF_QUOTED = re.compile(_IN_QUOTES)
_REST_OF_RECORD = re.compile(_RECORD)
_RECORDS = re.compile(rb"(?:" + _RECORD + rb")*+")
_FIELDS = re.compile(rb"(?:" + _FIELD + rb",)*+")
_BORDER = re.compile(rb"[,\n]")


def _rest_of_field(state: int, data: bytes, at: int) -> tuple[int, int]:
    """(state, position) behind the field that `at` lies in, or at the end of `data`."""
    end = len(data)
    if state in (PLAIN, PLAIN_CR):
        if state == PLAIN_CR and data[at : at + 1] == b"\n":
            return RECORD, at + 1
        if border := _BORDER.search(data, at):
            return (FIELD if border[0] == b"," else RECORD), border.end()
        return (PLAIN_CR if data.endswith(b"\r") else PLAIN), end
    if state == QUOTE and data[at : at + 1] == b'"':
        state, at = QUOTED, at + 1
    if state == QUOTED:
        at = _REST_OF_QUOTED.match(data, at).end()
        if at == end:
            return QUOTED, end
        state, at = QUOTE, at + 1
    if state == QUOTE and data[at : at + 1] == b"\r":
        state, at = QUOTE_CR, at + 1
    if at == end:
        return state, end
    if data[at : at + 1] == b"\n":
        return RECORD, at + 1
    return (FIELD, at + 1) if state == QUOTE and data[at : at + 1] == b"," else (BROKEN, end)


def scan(state: int, data: bytes) -> tuple[int, int, int]:
    """(state behind `data`, first, last): complete records lie from `first` to `last`; -1 if no record begins."""
    at, first = 0, 0 if state in (RECORD, MARK) else -1
    if state >= MARK:
        seen = _MARK[: state - MARK]
        start = seen + data[: 3 - len(seen)]
        if start == _MARK:
            state, at = (RECORD if first == 0 else FIELD), 3 - len(seen)
        elif _MARK.startswith(start):
            return MARK + len(start), first, first
        else:
            state = PLAIN if seen else RECORD
    if state == BROKEN or not data:
        return state, first, first
    if state not in (RECORD, FIELD):
        state, at = _rest_of_field(state, data, at)
        if state == RECORD:
            first = at
        elif state != FIELD:
            return state, first, first
    if state == FIELD and (rest := _REST_OF_RECORD.match(data, at)):
        state, at = RECORD, rest.end()
        first = at
    last = first
    if state == RECORD:
        if (end := _RECORDS.match(data, at).end()) > at:
            at = last = end
    if (end := _FIELDS.match(data, at).end()) > at:
        state, at = FIELD, end
    if at < len(data):
        quoted = data[at : at + 1] == b'"'
        state, _ = _rest_of_field(QUOTED if quoted else PLAIN, data, at + quoted)
    return state, first, last


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[scan(state, data.as_py()) for state in STATES] for data in batch.column(2)]
        ends = pa.array([[end for end, _, _ in f] for f in found], pa.list_(pa.int32()))
        begins = pa.array([[first >= 0 for _, first, _ in f] for f in found], pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], ends, begins], names=["path", "chunk_no", "ends", "begins"])


def _chain(outcomes: pd.DataFrame) -> pd.DataFrame:
    """The true start of each chunk of a file, and the chunk in which the record at its start began."""
    rows, state, origin = [], MARK, -1
    for path, chunk, ends, begins in outcomes.sort_values("chunk_no").itertuples(index=False):
        rows.append((path, chunk, state, origin))
        if begins[state]:
            origin = chunk
        state = int(ends[state])
    if state in (QUOTED, QUOTE_CR, BROKEN):
        rows = []
    return pd.DataFrame(rows, columns=["path", "chunk_no", "state", "origin"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, origin, cut, chunk_no, opens, data): complete records, and parts of records that were cut."""
    for batch in batches:
        rows = []
        for path, chunk, data, state, origin in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            _, first, last = scan(state, data)
            if first < 0:
                first = last = len(data)
                tail = b""
            else:
                tail = data[last:]
            opens = state == MARK
            rows += [
                (path, origin, True, chunk, False, data[:first]), (path, chunk, False, chunk, opens, data[first:last]),
                (path, chunk, True, chunk, opens and first == last, tail),
            ]
        columns = zip(*(row for row in rows if row[-1]), strict=True)
        names = ["path", "origin", "cut", "chunk_no", "opens", "data"]
        types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
        if arrays:
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def _records(data: bytes, opens: bool) -> Iterator[list[str]]:
    return csv_records(data.decode("utf-8-sig" if opens else "utf-8"))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of records and the first one of each block; NULL for what can't be read."""
    for batch in batches:
        counts, heads = [], []
        for opens, data in zip(batch.column(3).to_pylist(), batch.column(4), strict=True):
            count, head = 0, None
            try:
                for record in _records(data.as_py(), opens):
                    head = record if head is None else head
                    count += 1
            except Exception:  # whatever the parser or decoder objects to makes the file unreadable
                count = None
            counts.append(count)
            heads.append(head)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(heads, pa.list_(pa.string()))],
            names=["path", "origin", "cut", "records", "head"],
        )


_CELLS = pa.schema([
    ("path", pa.string()), ("row_no", pa.int64()), ("col_no", pa.int32()), ("header", pa.string()), ("value", pa.string()),
])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(cells):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*cells, strict=True), _CELLS, strict=True)], schema=_CELLS)

    cells = []
    for batch in batches:
        for path, opens, data, before, header in zip(*(batch.column(i) for i in range(5)), strict=True):
            path, header = path.as_py(), header.as_py()
            # The header is record 0.
            for row_no, record in enumerate(_records(data.as_py(), opens.as_py()), before.as_py()):
                if row_no:
                    cells += [(path, *cell) for cell in record_cells(header, row_no, record)]
                if len(cells) > 50_000:
                    yield batch_of(cells)
                    cells = []
    if cells:
        yield batch_of(cells)


def chunked_csv_scan(chunks: DataFrame) -> DataFrame:
    """(path, row_no, col_no, header, value): the cells of CSV files in `chunks` (path, chunk_no, data).

    `chunk_no` orders a file's chunks; numbers may be missing, but not repeat.  The
    cells are those that the whole file would give, wherever it was cut.  Files that
    end inside quotes, have text behind a closing quote or aren't UTF-8 give none.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.select("path", F.col("chunk_no").cast("long").alias("chunk_no"), "data").where("length(data) > 0")
    outcomes = chunks.mapInArrow(_outcomes, "path string, chunk_no long, ends array<int>, begins array<boolean>")
    # A few numbers for each chunk come together here, not the chunks.
    starts = outcomes.groupBy("path").applyInPandas(_chain, "path string, chunk_no long, state int, origin long")
    pieces = chunks.join(starts, ["path", "chunk_no"]).select("path", "chunk_no", "data", "state", "origin").mapInArrow(
        _pieces, "path string, origin long, cut boolean, chunk_no long, opens boolean, data binary"
    )
    # Each group of pieces is one record.
    blocks = cut_lineage(
        pieces.groupBy("path", "origin", "cut").agg(
            F.max("opens").alias("opens"), F.sort_array(F.collect_list(F.struct("chunk_no", "data"))).alias("parts")
        ).select(
            "path", "origin", "cut", "opens",
            F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["data"])).alias("data"),
        )
    )
    measured = cut_lineage(
        blocks.mapInArrow(_measured, "path string, origin long, cut boolean, records long, head array<string>")
    )
    files = measured.groupBy("path").agg(
        F.min_by("head", F.when(F.col("records") > 0, F.struct("origin", "cut"))).alias("header"),
        F.max(F.col("records").isNull()).alias("unreadable"),
    ).where("NOT unreadable AND header IS NOT NULL").drop("unreadable")
    order = Window.partitionBy("path").orderBy("origin", "cut").rowsBetween(Window.unboundedPreceding, -1)
    places = measured.select(
        "path", "origin", "cut", F.coalesce(F.sum("records").over(order), F.lit(0)).alias("before")
    ).join(files, "path")
    return blocks.join(places, ["path", "origin", "cut"]).select("path", "opens", "data", "before", "header").mapInArrow(
        _cells, "path string, row_no long, col_no int, header string, value string"
    )
