"""Readers and cell cleaning on files the tests build (all contents made up)."""

import io
import zipfile
from rosterlink.sources import parsers

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(rows_first, rows_second=(("other",),), shared=None) -> bytes:
    """A minimal two-sheet workbook; cells are (ref, kind, value, style)."""

    def sheet(rows):
        out = []
        for r, cells in rows:
            cs = []
            for ref, kind, value, style in cells:
                s = f' s="{style}"' if style else ""
                if kind == "inline":
                    cs.append(f'<c r="{ref}" t="inlineStr"{s}><is><t>{value}</t></is></c>')
                elif kind == "shared":
                    cs.append(f'<c r="{ref}" t="s"{s}><v>{value}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"{s}><v>{value}</v></c>')
            out.append(f'<row r="{r}">{"".join(cs)}</row>')
        return f'<worksheet {_NS}><sheetData>{"".join(out)}</sheetData></worksheet>'

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {_NS} {_R}><sheets><sheet name="Export" sheetId="1" r:id="rId7"/>'
            f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId2" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId7" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {_NS}><numFmts><numFmt numFmtId="170" formatCode="yyyy/mm/dd"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        )
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{items}</sst>")
        z.writestr("xl/worksheets/sheet2.xml", sheet(rows_first))
        z.writestr("xl/worksheets/sheet1.xml", sheet([(1, [("A1", "inline", "wrong sheet", None)])]))
    return buf.getvalue()


WORKBOOK_ROWS = [
    (1, [("A1", "inline", "ID", None), ("B1", "shared", "0", None), ("D1", "inline", "Expire Date", None)]),
    (2, [("A2", "num", "100024937", None), ("B2", "inline", "NA", None), ("D2", "num", "46824", "1")]),
    (4, [("A4", "num", "12.5", None), ("C4", "inline", "note", None), ("D4", "num", "45370", "2")]),
]


def test_csv_cells_quotes_newlines_bom_and_tokens():
    text = '﻿ID,Name,,Note\r\n1,"Doe, ""J""",x,"two\nlines"\r\n2,NA,,\r\n\r\n3\r\n'
    cells = list(parsers.csv_cells(text.encode("utf-8")))
    by = {(r, c): (h, v) for r, c, h, v in cells}
    assert by[(1, 2)] == ("Name", 'Doe, "J"')
    assert by[(1, 4)] == ("Note", "two\nlines")
    assert by[(1, 3)] == ("", "x")
    assert by[(2, 2)] == ("Name", None)
    assert by[(2, 4)] == ("Note", None)
    assert by[(3, 1)] == ("ID", "3") and by[(3, 4)] == ("Note", None)
    assert max(r for r, _, _, _ in cells) == 3


def test_header_only_csv_has_no_rows():
    assert list(parsers.csv_cells(b"a,b\n")) == []


def test_workbook_first_sheet_sparse_dates_and_header_row():
    content = make_xlsx(WORKBOOK_ROWS, shared=["Name"])
    cells = {(r, c): (h, v) for r, c, h, v in parsers.workbook_cells(content)}
    assert cells[(1, 1)] == ("ID", "100024937")
    assert cells[(1, 2)] == ("Name", None)
    assert cells[(1, 4)] == ("Expire Date", "2028-03-12")
    assert cells[(3, 1)] == ("ID", "12.5")
    assert cells[(3, 3)] == (None, "note")
    assert cells[(3, 4)] == ("Expire Date", "2024-03-19")
    assert (2, 1) not in cells
    promoted = list(parsers.workbook_cells(content, header_row=1))
    assert {(r, c): (h, v) for r, c, h, v in promoted}[(2, 1)] == ("100024937", "12.5")
