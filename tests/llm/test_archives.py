"""WARC archives, read back whole, record by record, and by a plain Zstandard reader."""

import glob
import hashlib
from datetime import datetime

import zstandard

from cardrecon.llm.archives import fetch_records, read_archive, write_archive
from cardrecon.llm.queries import archived_pages

LONG = "<p>" + "é" * 60 + "</p>"
PAGES = [(9, "http://a.example/9", LONG), (3, "http://a.example/ü b\r\nX: y", LONG), (12, None, LONG), (4, "http://b.example/", None),
         (5, "", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "x" * 100), (10, "u", "x" * 100), (11, "u", "x" * 99), (13, "u", "\r\n\r\nWARC/1.1\r\n" * 3000)]


def table(spark, pages=PAGES):
    return spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, payload string, _first int")


def test_records_come_back(spark, tmp_path):
    folder = f"{tmp_path}/archive"
    write_archive(table(spark), folder, datetime(2025, 1, 2), frame_bytes=500)
    records = {r.record_id: r for r in read_archive(spark, folder).collect()}
    assert {i: r.refers_to for i, r in records.items() if r.refers_to is not None} == {9: 3, 12: 3, 10: 8}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert records[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert records[page_id].payload == (None if records[page_id].record_type == "revisit" else payload)
    assert records[3].url == "http://a.example/%C3%BC%20b%0D%0AX:%20y" and records[12].url is None
    wanted = spark.createDataFrame([(13,), (3,), (3,), (9,), (77,)], "record_id long")
    assert {r.record_id: r for r in fetch_records(spark, folder, wanted).collect()} == {i: records[i] for i in (3, 9, 13)}


def test_other_readers_skip_the_seek_table(spark, tmp_path):
    write_archive(table(spark).coalesce(1), f"{tmp_path}/archive", datetime(2025, 1, 2), frame_bytes=500)
    text = b""
    for name in glob.glob(f"{tmp_path}/archive/bundles/*.warc.zst"):
        with open(name, "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES) and text.count(b"WARC-Type: revisit") == 3


def test_page_report(spark, tmp_path):
    table(spark, [*PAGES, PAGES[-1], (40, None, LONG)]).write.parquet(f"{tmp_path}/pages.parquet")
    rows = sorted(tuple(r) for r in archived_pages(spark, str(tmp_path)).collect())
    size = {i: len((h or "").encode()) for i, _, h in [*PAGES, (40, None, LONG)]}
    assert len(rows) == len(PAGES) + 2 and all(r[1] == size[r[0]] for r in rows)
    assert {r[0]: r[4] for r in rows if r[3] == "revisit"} == {9: 3, 12: 3, 10: 8, 40: 3}


def test_empty_table(spark, tmp_path):
    write_archive(table(spark).limit(0), f"{tmp_path}/archive")
    assert read_archive(spark, f"{tmp_path}/archive").collect() == []
