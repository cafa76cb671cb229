"""Files saved again are told from changed ones, whatever the order of their rows."""

from rosterlink.operators.fingerprints import changed_content, file_fingerprints

CELLS = "file_name string, row_no long, col_no int, header string, value string, error string"


def cells(spark, files):
    rows = [
        (name, r, c, f"h{c}", value, None)
        for name, table in files.items() for r, row in enumerate(table) for c, value in enumerate(row)
    ]
    return spark.createDataFrame([*rows, ("broken", None, None, None, None, "unreadable"), ("broken", 0, 0, "h", "x", None)], CELLS)


def test_only_changed_rows_make_a_file_modified(spark):
    table = [("1", "ann"), ("2", None), ("2", None), ("3", "")]
    cases = {
        "reordered": ([table[i] for i in (3, 1, 0, 2)], "SKIP"),
        "empty row added": ([*table, (None, None)], "SKIP"),
        "row more often": ([*table, table[1]], "MODIFIED"),
        "other row repeated": ([table[0], *table[:2], table[3]], "MODIFIED"),
        "empty text for NULL": ([table[0], ("2", ""), *table[2:]], "MODIFIED"),
        "cells swapped between rows": ([("2", "ann"), ("1", None), *table[2:]], "MODIFIED"),
        "cells swapped between columns": ([("ann", "1"), *table[1:]], "MODIFIED"),
        "space added": ([("1", "ann "), *table[1:]], "MODIFIED"),
    }
    loaded = file_fingerprints(cells(spark, dict.fromkeys(cases, table)))
    landed = file_fingerprints(cells(spark, {name: rows for name, (rows, _) in cases.items()} | {"first time": table, "no rows": [(None,)]}))
    got = {r["file_name"]: (r["rows"], r["change"]) for r in changed_content(landed, loaded).collect()}
    count = lambda rows: sum(any(v is not None for v in row) for row in rows)
    assert got == {name: (count(rows), change) for name, (rows, change) in cases.items()} | {"first time": (4, "NEW")}
