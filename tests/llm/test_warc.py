"""Archives: exact round trip of payloads, revisits, segments and broken records."""

import gzip
import os
from hashlib import sha1

from sparkclim.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 9000
    pages = {1: "same" * 250, 2: "same" * 250, 9: "same" * 250, 3: "short", 4: "short", 5: None, 6: "", 7: long, 8: long, 10: "x" * 999,
             11: "x" * 999, 12: "\r\n\r\n", 13: "é" * 40_000, None: "no id"}
    rows = [(i, None if i == 4 else f"http://host/{i} a\nb", t, "x") for i, t in pages.items()]
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(rows + rows[:4], SCHEMA), folder)
    found = warc.read_archives(spark, folder)
    got = {r.page_id: r for r in warc.payload_report(found).collect()}
    assert set(got) == set(pages) and all(r.complete for r in got.values())
    refers = {1: 9, 2: 9, 7: 8}
    for i, text in pages.items():
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit" if i in refers else "response"), refers.get(i))
    payloads = {r.record_id: r.payload for r in found.where("payload is not null").collect()}
    assert bytes(payloads["urn:page:8"]).decode() == long
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".gz")]
    text = b"".join(gzip.open(f).read() for f in files)
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and b"WARC-Type: continuation" in text


def test_broken_archives(spark, scratch):
    records = [*warc.records("urn:page:1", None, b"x" * 100_000, "d", None, "t"), *warc.records("urn:page:2", None, b"y", "d", None, "t")]
    assert len(records) == 5
    path = os.path.join(scratch, "part.warc")
    with open(path, "wb") as f:  # one segment is missing
        f.write(warc.RECORD_END.join(records[:2] + records[3:]) + warc.RECORD_END)
    got = {r.record_id: (r.complete, r.payload) for r in warc.read_archives(spark, path).collect()}
    assert got == {"urn:page:1": (False, None), "urn:page:2": (True, b"y")}
    assert warc.unchunked(b"3\r\nab\r\n0\r\n\r\n") is None


def test_empty_table(spark, scratch):
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0
