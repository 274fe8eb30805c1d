import gzip
import io
import os

import pytest

from keyflux.llm import warc

# Made-up pages; the second holds a gzip signature and the third does not compress.
PAGES = [
    (1, "http://a/?x=é y", "<p>same</p>"), (2, None, "\x1f\x8b\x08" * 9), (3, "http://b/", os.urandom(90_000).hex()),
    (5, "http://c/", "<p>same</p>"), (4, "http://d/", "<p>same</p>"), (6, "http://e/", None), (7, "http://f/", ""),
    (5, "http://c/", "<p>same</p>"), (None, "http://g/", "<p>same</p>"),
]


@pytest.mark.parametrize("range_bytes", [1000, 1 << 20])
def test_archives_give_back_every_page_once(spark, scratch_dir, range_bytes):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id int, url string, html string, size int")
    files = warc.write(pages.repartition(2), scratch_dir)
    rows = warc.read(files, range_bytes).collect()
    assert sorted((r["page_id"], r["refers_to"]) for r in rows if r["page_id"]) == [
        (1, 5), (2, None), (3, None), (4, 5), (5, None), (5, None), (6, 7), (7, None)
    ]
    assert len(rows) == len(PAGES)
    html = {p: (h or "").encode() for p, _, h in PAGES}
    for r in rows:
        assert r["record_type"] == ("response" if r["refers_to"] is None else "revisit")
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html[r["page_id"]]), warc.digest(html[r["page_id"]]))
        assert r["payload"] == (None if r["refers_to"] else html[r["page_id"]])
    for file in files.collect():
        with gzip.open(file["path"]) as whole:
            assert whole.read().count(b"WARC-Record-ID") > 0


def test_small_payloads_are_never_revisits_and_no_pages_give_no_files(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string")
    rows = warc.read(warc.write(pages, scratch_dir, min_bytes=1000)).collect()
    assert {r["record_type"] for r in rows} == {"response"}
    assert warc.read(warc.write(pages.limit(0), scratch_dir)).count() == 0


def test_every_cut_reads_each_record_once():
    packed = b"".join(warc.member(i, "u", os.urandom(50 * i), None, "2024-01-01T00:00:00Z") for i in range(20))
    noise = b"\x1f\x8b\x08" + packed[:0] + b"\x1f\x8b\x08noise"
    data = packed[: len(packed)] + noise + packed
    for step in (7, 100, 4096, len(data)):
        found = [r for at in range(0, len(data), step) for r in warc.records(io.BytesIO(data), at, min(at + step, len(data)))]
        assert [warc.parsed(r)["page_id"] for r in found] == [*range(20), *range(20)]


def test_addresses_of_object_stores():
    paths = ["s3a://bucket/s3a://x", "s3://bucket/x", "/data/s3a://x", "gs://bucket/x"]
    assert [warc.address(p) for p in paths] == ["s3://bucket/s3a://x", *paths[1:]]
