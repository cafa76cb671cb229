"""Per-file decoders for landed exports: CSV text and XLSX workbooks.

These are the small per-file helpers the landing reader runs inside Spark
tasks (see `rosterlink.sources.landing`).  Each turns one file's bytes into
cells `(row_no, col_no, header, value)`; Spark distributes the files, and
everything after the cells (column dropping, naming, typing, pivoting) is
done with DataFrame operations.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

# Cell texts read as missing values, as spreadsheet exports write them.
NULL_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)


def null_token(text: str | None) -> str | None:
    return None if text is None or text in NULL_TOKENS else text


# --- CSV ---------------------------------------------------------------------


def csv_records(text: str):
    """Yield the fields of every record; blank lines are skipped.

    LF or CRLF records; quoted fields may hold commas, line breaks and doubled
    quotes.  A lone CR is part of its field, and fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    # The parser would end a record at a lone CR, so a character that the text doesn't use stands for it.
    lone_cr = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    text = re.sub(r"\r(?!\n)", lone_cr, text)
    for record in csv.reader(io.StringIO(text, newline=""), strict=True):
        if record:
            yield [field.replace(lone_cr, "\r") for field in record]


def record_cells(header: list[str], row_no: int, record: list[str]):
    """Yield (row_no, col_no, header, value) for a data record.

    Records shorter than the header yield NULL for the missing trailing fields.
    """
    for i in range(max(len(header), len(record))):
        value = null_token(record[i]) if i < len(record) else None
        yield row_no, i + 1, header[i] if i < len(header) else None, value


def csv_cells(content: bytes):
    """Yield (row_no, col_no, header, value) for every field of every data record.

    UTF-8 with an optional byte-order mark; the first record is the header.
    """
    records = csv_records(content.decode("utf-8-sig"))
    header = next(records, [])
    for row_no, record in enumerate(records, 1):
        yield from record_cells(header, row_no, record)


# --- XLSX --------------------------------------------------------------------

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_R_ID = "{%s}id" % _NS["r"]

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 30, 36, 45, 46, 47, 50, 57])

_EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Concatenated text of all <t> elements (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.iter("{%s}numFmt" % _NS["m"]):
        custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
    styles = set()
    xfs = root.find("m:cellXfs", _NS)
    if xfs is None:
        return styles
    for i, xf in enumerate(xfs.findall("m:xf", _NS)):
        fid = int(xf.get("numFmtId") or 0)
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
            styles.add(i)
    return styles


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.find("m:sheets", _NS)
    if sheets is None or not len(sheets):
        raise ValueError("workbook has no sheets")
    rid = sheets[0].get(_R_ID)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % _NS["pr"]):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return "xl/" + target
    raise ValueError("first sheet not found")


def _shortest_number(text: str) -> str:
    value = float(text)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def sheet_cells(content: bytes):
    """Yield (sheet_row, col_no, value) for every non-empty cell of the first sheet.

    Text as written, numbers in shortest decimal form, date-styled numbers
    as ISO dates, booleans as True/False.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.findall("m:si", _NS)]
    date_styles = _date_styles(zf)
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    data = sheet.find("m:sheetData", _NS)
    if data is None:
        return
    row_seq = 0
    for row in data.findall("m:row", _NS):
        row_seq = int(row.get("r")) if row.get("r") else row_seq + 1
        col_seq = 0
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            match = _CELL_REF.match(ref or "")
            col_seq = _col_number(match.group(1)) if match else col_seq + 1
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            raw = v.text if v is not None else None
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            elif kind == "s":
                value = shared[int(raw)] if raw is not None else None
            elif kind in ("str", "e"):
                value = raw
            elif kind == "b":
                value = None if raw is None else ("True" if raw.strip() == "1" else "False")
            else:
                if raw is None or raw == "":
                    value = None
                elif int(cell.get("s") or 0) in date_styles:
                    value = (_EXCEL_EPOCH + dt.timedelta(days=int(float(raw)))).isoformat()
                else:
                    value = _shortest_number(raw)
            if value is None or value == "":
                continue
            yield row_seq, col_seq, value


def workbook_cells(content: bytes, header_row: int = 0):
    """Cells of the first sheet with the header taken from sheet row header_row + 1.

    Rows up to the header are skipped; row_no counts from 1 after the header.
    Null tokens are missing values in data cells; as headers they are names.
    Sheet rows are stored in order, so the header is known before the data.
    """
    header_line = header_row + 1
    header = {}
    for sheet_row, col, value in sheet_cells(content):
        if sheet_row == header_line:
            header[col] = value
        elif sheet_row > header_line:
            yield sheet_row - header_line, col, header.get(col), null_token(value)
