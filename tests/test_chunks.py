"""CSV files cut into chunks give the same cells as whole ones (all contents made up)."""

import random
from collections import Counter

import pytest

from rosterlink.sources import chunks, parsers

PARTS = ['"', '""', ",", "\n", "\r\n", "\r", "a", "é", "日", " ", "NA", '"x, y"', '"line\nbreak"', '"say ""hi"""', "﻿", "\x00"]


def whole(content):
    try:
        return list(parsers.csv_cells(content))
    except Exception:  # any fault makes the whole file unreadable
        return []


def made_files(rng, count):
    files = {}
    for i in range(count):
        weights = [1, 1] + [6] * 14 if i % 2 else [0, 0, 9, 6, 4, 1, 6, 2, 2, 1, 2, 3, 2, 2, 1, 1]
        text = "".join(rng.choices(PARTS, weights, k=rng.choice([0, 3, 12, 60])))
        files[f"f{i}"] = ("﻿" * (i % 3 == 0) + text).encode()
    files |= {"bad": b'a,b\n1,"\xff"\n2,3\n', "open": b'a\n1\n"2', "header": b"a,b", "mark": b"\xef\xbb\xbf", "blank": b"\n\r\n\n"}
    return files


def cut(content, rng, size):
    at, number = 0, 0
    while at < len(content):
        length = rng.randint(1, size)
        yield number, content[at : at + length]
        at, number = at + length, number + rng.randint(1, 3)


@pytest.mark.parametrize("size", [1, 5, 40])
def test_cells_do_not_depend_on_the_cuts(spark, size):
    rng = random.Random(size)
    files = made_files(rng, 500)
    rows = [(path, number, bytearray(data)) for path, content in files.items() for number, data in cut(content, rng, size)]
    rng.shuffle(rows)
    cells = chunks.chunked_csv_scan(spark.createDataFrame(rows, "path string, chunk_no int, data binary"))
    expected = Counter((path, *cell) for path, content in files.items() for cell in whole(content))
    assert len({path for path, *_ in expected}) > 60
    assert Counter(map(tuple, cells.collect())) == expected


def test_no_chunks(spark):
    assert chunks.chunked_csv_scan(spark.createDataFrame([], "path string, chunk_no int, data binary")).count() == 0
