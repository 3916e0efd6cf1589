"""Archives written and read back, as a whole, by tool and record by record."""

from __future__ import annotations

import glob
import hashlib

import zstandard

from meterflow.llm import warc


def test_archives_come_back_whole(spark, tmp_path, monkeypatch):
    shared, other = "ü" * 700, "x" * 5000
    rows = [(i, f"http://h/{i}?a=b c\r\n", f"<p>{i}</p>" * (i % 9)) for i in range(60)]
    rows += [(100, None, shared), (101, "http://h/é", shared), (102, "u", shared), (103, "u", other), (104, "u", None), (105, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame([(*r, 7) for r in rows], "page_id long, url string, html string, size int")
    index = warc.write_archives(pages, str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    found = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (100, 101)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 102) if revisit else ("response", None))
    for r in index.where("page_id in (3, 101, 105)").collect():
        record = warc.read_record(r["bundle"], r["frame_start"], r["frame_bytes"], r["offset"], r["length"])
        assert f"WARC-Record-ID: <{warc.PAGE_ID}{r['page_id']}>".encode() in record
    for path in glob.glob(f"{tmp_path}/w/*.warc.zst"):
        with open(path, "rb") as bundle:
            plain = zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n") and plain == b"".join(warc.read_frames(path))


def test_bundles_have_many_frames(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    writer = warc.BundleWriter(str(tmp_path / "b.warc.zst"))
    records = {i: warc.page_record(str(i), "http://h/", b"p" * i * 10, "00" * 20, i * 10, None, "2026-01-01T00:00:00Z") for i in range(90)}
    index = [row for i, record in records.items() for row in writer.add(str(i), record)] + list(writer.close())
    assert len({row[2] for row in index}) > 10
    for page_id, *where in index:
        assert warc.read_record(where[0], *where[2:]) == records[int(page_id)]
    assert len(list(warc.read_frames(str(tmp_path / "b.warc.zst")))) == len({row[2] for row in index})


def test_large_null_and_repeated_page_ids(spark, tmp_path):
    big = 9007199254740987  # not exact as a double from 2**53 on
    shared = "s" * 2000
    rows = [(big, shared), (big + 6, shared), (big + 6, shared), (None, shared), (None, "n"), (7, "t" * 2000)]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(5), str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(index)
    found = sorted((str(r["page_id"]), r["payload_bytes"], r["refers_to"]) for r in records.collect())
    expected = [(big, 2000, big + 6), (big + 6, 2000, None), (big + 6, 2000, None), (None, 2000, big + 6), (None, 1, None), (7, 2000, None)]
    assert found == sorted((str(i), n, other) for i, n, other in expected)
    both = index.unionByName(warc.write_archives(pages, str(tmp_path / "v"), "2026-01-01T00:00:00Z"))
    bundles = both.select("bundle").distinct().count()
    assert bundles > 1 and warc.read_archives(both).rdd.getNumPartitions() == bundles


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"), "2026-01-01T00:00:00Z")).count() == 0
