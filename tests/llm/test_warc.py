"""Archives: an exact round trip, revisits, and reads of a selection."""

import gzip
import hashlib

from pyspark.sql import functions as F

from eventlens.llm import warc

BIG = "<p>" + "é" * 600 + "</p>"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")


def written(spark, tmp_path, rows):
    folder = f"file://{tmp_path}/archive"
    return warc.write_archives(pages(spark, [(*r, "an extra column") for r in rows]), folder), folder


def expected(rows):
    out = []
    for number, _, html in rows:
        payload = (html or "").encode()
        equal = [n for n, _, h in rows if n is not None and (h or "") == (html or "")]
        to = max(equal) if len(payload) >= 1000 and equal and max(equal) != number else None
        out.append((number, len(payload), hashlib.sha1(payload).hexdigest(), "response" if to is None else "revisit", to))
    return sorted(out, key=repr)


# Made-up pages: repeated, missing and odd values, marks of the format inside a payload.
ROWS = [(1, "http://a.example/1", BIG), (2, "http://a.example/é?x=a b", BIG), (3, None, BIG), (None, "http://a.example/n", BIG),
        (4, "http://a.example/\r\nWARC-Type: x", "small"), (5, "", "small"), (6, "http://b.example", None), (7, "u", ""),
        (8, "u", "WARC/1.1\r\n\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" * 40), (9, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "y" * 1000), (12, "u", "y" * 1000)]


def test_pages_come_back(spark, tmp_path):
    index, folder = written(spark, tmp_path, ROWS)
    back = warc.read_records(index, folder)
    got = back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(ROWS)
    texts = {r.page_id: r.payload for r in back.where("record_type = 'response'").collect()}
    assert all(bytes(texts[n]).decode() == (html or "") for n, _, html in ROWS if n in texts)
    assert back.where("page_id = 4").first().url == "http://a.example/%0D%0AWARC-Type: x"


def test_a_selection_is_read_in_few_pieces(spark, tmp_path, monkeypatch):
    index, folder = written(spark, tmp_path, [(i, "u", str(i) * 50) for i in range(300)])
    got = warc.read_records(index.where("page_id % 7 = 0"), folder).select("page_id", F.length("payload").alias("n")).collect()
    assert sorted(map(tuple, got)) == [(i, len(str(i)) * 50) for i in range(0, 300, 7)]
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    assert list(warc._together([(0, 5), (5, 5), (19, 5), (40, 1)])) == [[(0, 5), (5, 5), (19, 5)], [(40, 1)]]


def test_archives_are_plain_warc_files(spark, tmp_path):
    index, _ = written(spark, tmp_path, ROWS)
    for name in {r.archive for r in index.collect()}:
        data = gzip.open(tmp_path / "archive" / "archives" / name).read()
        here = index.where(F.col("archive") == name).orderBy("offset").collect()
        for row in here:
            length = int(data.split(b"\r\nContent-Length: ", 1)[1].split(b"\r\n", 1)[0])
            head = data.index(b"\r\n\r\n") + 4
            assert data.startswith(b"WARC/1.1\r\nWARC-Type: " + row.record_type.encode())
            assert data[head + length:head + length + 4] == b"\r\n\r\n"
            data = data[head + length + 4:]
        assert data == b""


def test_empty_table(spark, tmp_path):
    index, folder = written(spark, tmp_path, [])
    assert warc.read_records(index, folder).collect() == []
