import gzip
import hashlib
import os

from pyspark.sql import functions as F

from bourse.llm.web_archive import LEAST_REVISIT, capture_index, read_captures, read_records, write_archives

# Made up to look like the start of a record inside a page.
QUOTED = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"


def _pages():
    long = "<p>é😀 " * 40_000
    texts = {1: None, 2: "", 3: "short", 4: "short", 9: long, 5: long, 7: long + ".", 10: QUOTED * 30, 11: QUOTED, 12: "\r\n\r\n", 13: "x" * LEAST_REVISIT, 14: "x" * LEAST_REVISIT}
    return [(k, None if k == 3 else f"http://a.example/{k}\nX-Page-ID: 8", text) for k, text in texts.items()]


def test_archives_round_trip(spark, scratch):
    rows = _pages()
    pages = spark.createDataFrame([*rows, rows[4], (None, "u", "n" * 200)], "page_id long, url string, html string").withColumn("payload", F.lit(1))
    write_archives(pages.repartition(3), f"{scratch}/warc", segment=5_000)
    captures = {r.page_id: r for r in read_captures(spark, f"{scratch}/warc").collect()}
    index = {r.page_id: r for r in capture_index(spark, f"{scratch}/warc").collect()}
    first = {}
    for page_id, _, html in sorted(rows):
        raw = (html or "").encode()
        origin = first.setdefault(raw, page_id) if len(raw) >= LEAST_REVISIT else page_id
        again = origin != page_id
        assert captures[page_id].intact and captures[page_id].payload == (None if again else raw)
        r = index[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", origin) if again else ("response", None))
    assert len(captures) == len(rows) + 1 and captures[None].payload == b"n" * 200
    assert {index[k].record_type for k in (9, 14)} == {"revisit"}


def test_files_are_archives(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "abc")], "page_id long, url string, html string"), f"{scratch}/warc")
    raw = b"".join(gzip.open(f"{scratch}/warc/{f}").read() for f in os.listdir(f"{scratch}/warc") if f.endswith(".gz"))
    head, block = raw.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and block.endswith(b"\r\n\r\n3\r\nabc\r\n0\r\n\r\n\r\n\r\n")
    assert f"Content-Length: {len(block) - 4}".encode() in head


def _record(kind, number, body, more="", version="1.1"):
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\n{more}Content-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_records_are_found_across_read_buffers(spark, scratch):
    os.makedirs(f"{scratch}/warc")
    for k in range(20):  # the second record starts at each place around the end of a buffer of 64 KB
        size = (1 << 16) - 10 + k - len(_record("response", 1, b"x" * 60_000)) + 60_000
        with gzip.open(f"{scratch}/warc/{k}.warc.gz", "wb") as f:
            f.write(_record("response", 1, b"x" * (size - 5) + b"0\r\n\r\n") + _record("response", 2, b"y", version="1.0"))
    got = read_records(spark, f"{scratch}/warc").groupBy("record_id", "complete").count().collect()
    assert sorted(tuple(r) for r in got) == [("<1>", True, 20), ("<2>", True, 20)]


def test_damage_is_reported(spark, scratch):
    record, http = _record, b"HTTP/1.1 200 OK\r\n\r\n"
    digest = f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'good').hexdigest()}\r\n"
    records = [  # made up to be damaged, but for the first and the fourth
        record("response", 1, http + b"good", digest),
        record("response", 2, http + b"bad", digest),
        record("response", 3, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\n", digest),
        record("continuation", "4b", b"od", "WARC-Segment-Origin-ID: <4>\r\nWARC-Segment-Number: 2\r\nWARC-Segment-Total-Length: 23\r\n"),
        record("response", 4, http + b"go", digest + "WARC-Segment-Number: 1\r\n"),
        record("response", 5, http + b"good", digest + "WARC-Segment-Number: 1\r\n"),
        record("response", 6, http + b"good and more", digest)[:-12],
    ]
    os.makedirs(f"{scratch}/warc")
    with gzip.open(f"{scratch}/warc/a.warc.gz", "wb") as f:
        f.write(b"".join(records))
    got = {r.record_id: r.intact for r in read_captures(spark, f"{scratch}/warc").collect()}
    assert got == {"<1>": True, "<2>": False, "<3>": False, "<4>": True, "<5>": False, "<6>": False}


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert capture_index(spark, f"{scratch}/warc").count() == 0
