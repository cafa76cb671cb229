import gzip
import io

import pytest

from rosterlink.llm import warc
from rosterlink.llm.tables import stored

PAGES = "page_id long, url string, html string, sha1 string"


def archived(pages, folder, **settings):
    return warc.read_archives(stored(warc.write_archives(pages, folder, **settings), "archives"), folder)


def test_pages_come_back_from_their_archives(spark, scratch):
    long = "<p>é</p>\r\n\r\n" * 200_000
    rows = [
        (1, "http://a.example/ü?q=1 2", "<html>x</html>", "a"), (2, None, "<html>x</html>", None), (3, "", None, None),
        (4, "http://b.example/\r\nX: y", "", None), (5, "u", long, None), (None, "n", "no id", None), (2, "again", "<html>x</html>", None),
    ]
    read = archived(spark.createDataFrame(rows, PAGES), scratch).collect()
    assert len(read) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for row in read:
        assert (row["payload_bytes"], row["payload_digest"]) == (len(html[row["page"]]), warc.digest(html[row["page"]]))
        assert row["payload"] == (html[row["page"]] if row["record_type"] == "response" else None)
    assert {r["page"]: r["refers_to"] for r in read} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}


def test_small_payloads_are_stored_each_time(spark, scratch):
    rows = [(1, "a", "x", ""), (2, "b", "x", ""), (3, "c", "long enough", ""), (4, "d", "long enough", "")]
    read = archived(spark.createDataFrame(rows, PAGES), scratch, least_bytes=5).collect()
    assert {r["page"]: r["record_type"] for r in read} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_no_pages(spark, scratch):
    assert archived(spark.createDataFrame([], PAGES), scratch).count() == 0


def test_damage_is_noticed():
    data = warc.record(1, "u", b"payload", 7, warc.digest(b"payload"), None, "2020-01-01T00:00:00Z")
    assert warc.parse(data)[2] == b"payload"
    # Deliberately corrupted records.
    for broken in (data.replace(b"payload\r\n", b"paylaod\r\n"), data[:-1], data + b"x"):
        with pytest.raises(ValueError):
            warc.parse(broken)
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(gzip.compress(data)[:-9])))
    assert list(warc.members(io.BytesIO(gzip.compress(data) * 3))) == [data] * 3
