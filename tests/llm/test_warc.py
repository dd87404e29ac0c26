"""Web archives: exact round trip, revisits and single-record reads."""

import struct

from cabflow.llm.warc import payload_digest, read_bundles, read_record, write_bundles


def test_round_trip(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/ x\r\ny", "<p>é</p>"), (3, None, None), (4, "u", ""),
            (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://a/", "<p>é</p>"), (7, "big", "z" * 300000), (None, "n", "<p>é</p>"),
            (8, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = write_bundles(pages, frame_bytes=1000)
    got = {r.page_id: r for r in read_bundles(index).collect()}
    assert len(got) == len(rows)
    largest = {"<p>é</p>": 6, "": 4}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        holder = largest.get(html or "", page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if holder == page_id else ("revisit", holder))
        assert r.payload == (payload if holder == page_id else None)
    [(fields, payload)] = read_record(index, 7)
    assert payload == b"z" * 300000 and fields["WARC-Type"] == "response"


def test_bundle_ends_with_seek_table(spark):
    pages = spark.createDataFrame([(i, "u", str(i) * 50) for i in range(9)], "page_id long, url string, html string")
    index = write_bundles(pages.coalesce(1), frame_bytes=1000)
    path = index.first().bundle.removeprefix("file://")
    data = open(path, "rb").read()
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    assert magic == 0x8F92EAB1 and frames == index.select("frame").distinct().count() > 1


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_bundles(write_bundles(pages)).count() == 0
