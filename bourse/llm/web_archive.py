"""Web pages in WARC archives: long records in segments, chunked transfer framing, and revisits of equal payloads.

Archives are gzip-compressed text files whose lines are records, so Spark's own committer writes them and its reader streams
them. A compressed file is read by one task from start to end. A payload may quote the line that starts a
record; such a record arrives in pieces and is put together by its Content-Length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.stored import stored

#: What records start with, before the rest of the version. Its first letter doesn't recur, which Hadoop's line reader relies on.
START = "WARC/1."
BETWEEN = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: Shorter payloads are always archived whole.
LEAST_REVISIT = 100
#: Bytes of a transfer chunk, and of a record's block before it goes on in continuation records.
CHUNK, SEGMENT = 1 << 13, 1 << 15

_RECORD = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, refers_to string, "
    "segment int, origin string, total long, complete boolean, block binary"
)
_FIELDS = {
    "WARC-Record-ID": "record_id", "WARC-Type": "record_type", "X-Page-ID": "page_id", "WARC-Target-URI": "url", "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to", "WARC-Segment-Number": "segment", "WARC-Segment-Origin-ID": "origin", "WARC-Segment-Total-Length": "total",
}


def _pieces(data: Column, size: int) -> Column:
    """A binary column cut into pieces of ``size`` bytes; none for no bytes."""
    starts = F.sequence(F.lit(1), F.octet_length(data), F.lit(size))
    return F.when(F.octet_length(data) > 0, F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))).otherwise(F.array().cast("array<binary>"))


def _chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing, as raw bytes in a string."""
    chunks = F.transform(_pieces(payload, CHUNK), lambda x: F.concat(F.hex(F.octet_length(x)), F.lit("\r\n"), x.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(chunks, ""), F.lit("0\r\n\r\n"))


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Archives ``pages(page_id, url, html)`` under ``path``, one capture for each page.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest page_id is a ``response`` and the others
    are ``revisit`` records without payload that refer to it. Pages without a page_id are always responses. A
    null html is an empty payload, and a null url is left out. Rows with the same page_id and html are one capture, under
    the smallest url. Line breaks in a url are percent-encoded. Other columns are not read.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("record_id", _record_id(F.col("page_id"), F.col("digest")))
    heads = rows.groupBy("record_id").agg(F.first("page_id").alias("page_id"), F.first("digest").alias("digest"), F.min("url").alias("url"), F.max(F.octet_length("payload")).alias("size"))
    first = heads.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    heads = heads.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("page_id") != F.col("first"), F.lit(False)))
    # Payloads are shuffled once: both sides are dealt by record_id.
    captures = rows.groupBy("record_id").agg(F.first("payload").alias("payload")).join(heads.hint("merge"), "record_id")
    block = F.concat(F.lit(HTTP), F.when(F.col("again"), F.lit("")).otherwise(_chunked(F.col("payload")))).cast("binary")
    parts = captures.select(
        "record_id", "page_id", "url", "digest", "first", "again", F.octet_length(block).alias("total"), F.posexplode(_pieces(block, segment)).alias("at", "part")
    )
    own, last = F.col("record_id"), F.ceil(F.col("total") / segment) - 1

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    later, several = F.col("at") > 0, F.col("total") > segment
    head = [
        F.lit(f"{START}1\r\n"),
        line("WARC-Type", F.when(later, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(later, F.concat(F.rtrim(own, F.lit(">")), F.lit("/"), F.col("at") + 1, F.lit(">"))).otherwise(own)),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("X-Page-ID", F.col("page_id")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(F.col("again"), _record_id(F.col("first"), F.col("digest")))),
        line("WARC-Segment-Number", F.when(several, F.col("at") + 1)),
        line("WARC-Segment-Origin-ID", F.when(later, own)),
        line("WARC-Segment-Total-Length", F.when(several & (F.col("at") == last), F.col("total"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("part")),
        F.lit("\r\n"),
    ]
    records = parts.select(F.concat(*head, F.col("part").cast("string")).alias("record"))
    records.write.option("lineSep", BETWEEN).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The single records of gzip-compressed archives, as ``_RECORD``; ``complete`` tells whether a record has all its bytes."""
    start = START.encode()

    def parsed(raw: bytes) -> tuple[dict, bytes, int]:
        head, _, body = raw.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n") if ": " in x)
        return fields, body, int(fields.get("Content-Length", 0))

    def row(fields: dict, body: bytes, length: int) -> dict:
        out = {name: fields.get(key) for key, name in _FIELDS.items()}
        out |= {k: None if out[k] is None else int(out[k]) for k in ("page_id", "segment", "total")}
        return out | {"complete": len(body) >= length, "block": body[:length]}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, held = None, None
        for batch in batches:
            out = []
            for name, raw in zip(batch["file"], batch["value"]):
                if held and (name != file or len(held[1]) >= held[2]):
                    out.append(row(*held))
                    held = None
                if held:  # the line before ended inside a payload
                    held = held[0], held[1] + start + raw, held[2]
                elif raw:
                    held = parsed(raw)
                file = name
            yield _frame(out)
        if held:
            yield _frame([row(*held)])

    def _frame(rows: list[dict]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=[x.split()[0] for x in _RECORD.split(", ")])
        return frame.astype({"page_id": "Int64", "segment": "Int32", "total": "Int64"})

    lines = spark.read.option("lineSep", START).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInPandas(run, _RECORD)


def _decoded(block: bytes) -> bytes | None:
    """The body of an HTTP response, its chunks joined; None if the framing is broken."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, page_id, url, payload_digest, refers_to, payload, intact`` of each capture under ``path``.

    Continuation records are joined to the record they continue, in the order of their segment numbers. ``payload`` is the decoded
    body, null for revisits and for what can't be decoded. ``intact`` is false if bytes or segments are missing, the total length
    differs, or a payload doesn't have its digest. Continuations without a first record give no capture.
    """
    records = read_records(spark, path)
    parts = F.array_sort(F.collect_list(F.struct("segment", "total", "complete", "block", *[c for c in _FIELDS.values() if c not in ("segment", "total", "origin")])))
    joined = records.filter("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("of")).agg(parts.alias("parts"))
    joined = joined.filter("parts[0].segment = 1").withColumn("whole", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary"))
    names = ["record_id", "record_type", "page_id", "url", "payload_digest", "refers_to"]
    ends = F.element_at("parts", -1)
    sound = F.forall("parts", lambda p: p["complete"]) & (ends["segment"] == F.size("parts")) & (ends["total"] == F.octet_length("whole"))
    joined = joined.select(*[F.col("parts")[0][c].alias(c) for c in names], F.coalesce(sound, F.lit(False)).alias("complete"), F.col("whole").alias("block"))
    whole = records.filter("segment is null").select(*names, "complete", "block")

    @F.pandas_udf("binary")
    def body(blocks: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _decoded(x) for x in blocks], dtype=object)

    revisit = F.col("record_type") == "revisit"
    captures = whole.union(joined).select(*names, "complete", body(F.when(~revisit, F.col("block"))).alias("payload"))
    digest = F.regexp_replace("payload_digest", "^sha256:", "")
    right = F.col("complete") & (revisit | F.coalesce(F.sha2("payload", 256) == digest, F.lit(False)))
    return captures.withColumn("payload_digest", digest).withColumn("intact", right).drop("complete")


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, intact`` of each capture, without payloads.

    ``refers_to`` is the page_id of the response that a revisit refers to, and its ``payload_bytes`` are those of that response.
    """
    found = read_captures(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url")
    found = stored(found, "capture_index")
    origin = found.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("of"), F.col("payload_bytes").alias("bytes"))
    return found.join(origin, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("of").alias("refers_to"), "intact"
    )
