"""WARC archives written and read by Spark: segmented records with chunked HTTP bodies.

Spark's text writer and reader move the files, so they lie on any storage
that Spark knows, and lost tasks leave nothing behind. A record is one line:
written, it ends with an empty line; read, it starts after the version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclim.llm.texts import map_batches
from sparkclim.session import checkpoint_dir

VERSION = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
CHUNK = 8_192
SEGMENT = 32_768
LEAST_SHARED = 1_000


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing. No chunk holds the line that starts a record, so readers may split files there."""
    out = []
    for part in re.split(rb"(?<=WARC)(?=/1\.1\r\n)", payload):
        out += [b"%x\r\n%b\r\n" % (len(c), c) for c in (part[at:at + CHUNK] for at in range(0, len(part), CHUNK))]
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)(;.*)?", body[at:line]) if line >= 0 else None
        if not size:
            return None
        length, at = int(size[1], 16), line + 2
        if not length:
            return b"".join(out)
        if body[at + length:at + length + 2] != b"\r\n":
            return None
        out.append(body[at:at + length])
        at += length + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def records(identifier: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """One page as a revisit or response record, a long response with continuation records."""
    common = {
        "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", uri) if uri else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{identifier}>", "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile}
        yield record(fields | common, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[at:at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    for n, segment in enumerate(segments, 1):
        fields = {"WARC-Type": "response" if n == 1 else "continuation", "WARC-Record-ID": f"<{identifier}>" if n == 1 else f"<{uuid.uuid4().urn}>"}
        if len(segments) > 1:
            fields |= {"WARC-Segment-Number": n, "WARC-Segment-Origin-ID": f"<{identifier}>" if n > 1 else None}
            fields |= {"WARC-Segment-Total-Length": len(block) if n == len(segments) else None}
        yield record(fields | common, segment)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   uri_column: str = "url", html_column: str = "html") -> None:
    """Write a WARC record for each page to gzipped archives in a new ``folder``.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with
    the largest id is stored and the others refer to it. Records longer than
    ``SEGMENT`` bytes are split into segments.

    A null page is empty. Rows that repeat an id count as one page, with one of
    their texts. An empty table writes no record. Other columns are
    ignored.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.col(id_column).alias("rank"), F.col(uri_column).alias("uri"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    known = rows.groupBy("id").agg(F.max(F.struct("digest", F.octet_length("html").alias("size"), "rank")).alias("page")).select("id", "page.*").checkpoint()
    stored = known.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("rank").alias("first"))
    refers = F.when(F.col("rank") < F.col("first"), F.col("first").cast("string")).alias("first")
    rows = rows.join(known.join(stored, "digest", "left").select("id", "digest", refers), ["id", "digest"]).dropDuplicates(["id", "digest"])

    def written(batch: pa.RecordBatch) -> dict:
        out: list[bytes] = []
        for r in batch.to_pylist():
            refers_to = None if r["first"] is None else f"urn:page:{r['first']}"
            out += records(f"urn:page:{r['id']}", r["uri"], r["html"].encode(), r["digest"], refers_to, date)
        return {"record": out}

    lines = map_batches(rows, written, "record binary", "html").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back, one row for each response or revisit.

    Columns: ``record_id, uri, record_type, refers_to, payload_digest`` (as
    stored), ``payload_bytes``, ``payload`` (null for revisits) and ``complete``.
    Continuation records are grouped by the record that they continue and put
    in the order of their numbers. ``complete`` is false, and ``payload`` null, if
    a segment is missing, a length differs or the chunks don't fit together.
    """
    lines = spark.read.option("lineSep", VERSION.decode()).text(folder).where("value != ''").select(F.col("value").cast("binary").alias("value"))
    schema = ("record_id string, uri string, record_type string, refers_to string, payload_digest string, origin string, "
              "number int, total long, whole boolean, block binary")
    parsed = map_batches(lines, _parse, schema, "value")
    segment = F.struct("number", "total", "whole", "block").alias("segment")
    heads = ("record_id", "uri", "record_type", "refers_to", "payload_digest")
    single = parsed.where("number is null").select(*heads, F.array(segment).alias("segments"))
    several = parsed.where("number is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in heads[1:]], F.sort_array(F.collect_list(segment)).alias("segments")
    ).select(*heads, "segments")
    sizes = F.aggregate("segments", F.lit(0), lambda n, s: n + F.octet_length(s["block"]))
    joined = single.unionByName(several).withColumn("size", sizes)
    return map_batches(joined, _reassemble, "record_id string, uri string, record_type string, refers_to string, payload_digest string, "
                                            "payload_bytes long, payload binary, complete boolean", "size")


def _parse(batch: pa.RecordBatch) -> dict:
    names = {"record_id": "warc-record-id", "uri": "warc-target-uri", "record_type": "warc-type", "refers_to": "warc-refers-to",
             "payload_digest": "warc-payload-digest", "origin": "warc-segment-origin-id", "number": "warc-segment-number",
             "total": "warc-segment-total-length"}
    out: dict[str, list] = {name: [] for name in [*names, "whole", "block"]}
    for value in batch.column("value").to_pylist():
        head, _, block = value.partition(RECORD_END)
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))}
        for name, field in names.items():
            found = fields.get(field)
            out[name].append(int(found) if found and name in ("number", "total") else found and found.strip("<>"))
        length = int(fields.get("content-length", -1))
        out["block"].append(block[:max(0, length)])
        out["whole"].append(length >= 0 and block[length:] in (b"", RECORD_END))
    return out


def _reassemble(batch: pa.RecordBatch) -> dict:
    out: dict[str, list] = {name: [] for name in ("payload_bytes", "payload", "complete")}
    for kind, segments in zip(batch.column("record_type").to_pylist(), batch.column("segments").to_pylist()):
        block, last = b"".join(s["block"] for s in segments), segments[-1]
        complete = all(s["whole"] for s in segments) and (
            last["number"] is None or [s["number"] for s in segments] == [*range(1, len(segments) + 1)] and last["total"] == len(block)
        )
        head, _, body = block.partition(RECORD_END)
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
        complete = complete and payload is not None
        payload = payload if complete and kind != "revisit" else None
        out["payload"].append(payload)
        out["payload_bytes"].append(len(payload) if payload is not None else int(stated[1]) if complete and stated else None)
        out["complete"].append(complete)
    return {name: batch.column(name) for name in ("record_id", "uri", "record_type", "refers_to", "payload_digest")} | out


def page_number(identifier: str) -> Column:
    """The page id in a record id; null for a page without one."""
    return F.nullif(F.regexp_extract(identifier, "^urn:page:(.*)$", 1), F.lit("")).cast("long")


def payload_report(found: DataFrame) -> DataFrame:
    """How each page is stored; the digest of a response is taken from the payload as read."""
    stored = F.regexp_replace("payload_digest", "^sha1:", "")
    return found.select(
        page_number("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha1("payload"), stored).alias("payload_digest"),
        "record_type", page_number("refers_to").alias("refers_to"), "complete",
    )
