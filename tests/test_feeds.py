"""Landing files: render fixed-width lines, frame and parse them back, including broken files."""

import datetime as dt
import gzip

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardrecon.plans.ingest import ingest_report
from cardrecon.sources.feeds import parse_feed
from cardrecon.sources.landing import detect_file_kind, gunzip_batches, read_framed_lines
from cardrecon.sources.layouts import LAYOUTS

FEED_DDL = "file_name string, modified_at timestamp, size_bytes long, body binary"
LOG_DDL = "log_id long, file_name string, kind string, state string, error string, rows_loaded long, loaded_at timestamp"


def render(kind, values):
    """One fixed-width line from a dict of field texts (missing fields blank)."""
    width = max(p + w - 1 for _, p, w, _ in LAYOUTS[kind])
    line = [" "] * width
    for name, pos, w, _ in LAYOUTS[kind]:
        v = values.get(name, "")
        for i, ch in enumerate(v[:w].ljust(w)):
            line[pos - 1 + i] = ch
    return "".join(line)


def feed_file(name, header, lines, trailer, gz=False, crlf=False, ts=dt.datetime(2025, 12, 1)):
    sep = "\r\n" if crlf else "\n"
    body = sep.join([header, *lines, trailer]).encode("utf-8")
    if gz:
        body = gzip.compress(body)
    return (name, ts, len(body), bytearray(body))


amount = st.integers(min_value=1, max_value=10**12)
day = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2049, 12, 31))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(amount, day, st.text("0123456789", min_size=1, max_size=26)), min_size=1, max_size=6),
       st.booleans(), st.booleans())
def test_render_then_parse_is_identity(spark, rows, gz, crlf):
    lines = [render("CCN", {"record_type": "DT", "amount_minor": str(a).zfill(13), "sale_date": d.strftime("%y%m%d"),
                            "unique_no": u.zfill(26), "auth_code": "000123"}) for a, d, u in rows]
    name = "CCN_01122025_t.dat" + (".gz" if gz else "")
    files = spark.createDataFrame([feed_file(name, "HR header", lines, f"TR{len(lines):06d}", gz, crlf)], FEED_DDL)
    got = parse_feed(files, "CCN").orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(2, len(rows) + 2))
    assert [(r.amount_minor, r.sale_date, r.unique_no) for r in got] == [(a, d, u.zfill(26)) for a, d, u in rows]


def test_framing_and_outcomes(spark):
    detail = render("LCN", {"merchant_id": "00000001", "sale_date": "1102025", "pay_date": "31022025",
                            "amount_minor": "00000000000", "unique_no": "1".zfill(26)})
    good = feed_file("LCN_01122025_a.dat", "HEADER x", ["", detail, "   ", detail[:60]], "FOOTER 2", crlf=True)
    only_frame = feed_file("CCN_02122025_b.dat", "HR", [], "TR0")
    # A deliberately truncated gzip body, made up for the test.
    broken = ("CDN_03122025_c.dat.gz", dt.datetime(2025, 12, 3), 5, bytearray(gzip.compress(b"HR\nx\nTR")[:12]))
    plain_twin = feed_file("LDN_04122025_d.dat", "HEADER", [render("LDN", {"merchant_id": "00000002"})], "FOOTER", ts=dt.datetime(2025, 12, 4))
    gz_twin = feed_file("LDN_04122025_d.dat.gz", "HEADER", [render("LDN", {"merchant_id": "00000002"})], "FOOTER", gz=True,
                        ts=dt.datetime(2025, 12, 5))
    logged = feed_file("CCN_05122025_e.dat", "HR", ["x"], "TR")
    other = feed_file("NOTAS.txt", "a", ["b"], "c")
    unknown = feed_file("XYZ_06122025_f.dat", "HR", ["x"], "TR")
    files = spark.createDataFrame([good, only_frame, broken, plain_twin, gz_twin, logged, other, unknown], FEED_DDL)
    log = spark.createDataFrame([(1, "CCN_05122025_e.dat", "CCN", "PROCESADO", None, 1, dt.datetime(2025, 12, 6))],
                                LOG_DDL)
    lines = read_framed_lines(files).filter(F.col("file_name") == "LCN_01122025_a.dat").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [2, 3]
    parsed = parse_feed(files, "LCN").orderBy("line_no").collect()
    assert parsed[0].sale_date == dt.date(2025, 10, 1) and parsed[0].pay_date is None
    assert parsed[0].amount_minor is None and parsed[0].merchant_id == 1
    assert parsed[1].unique_no is None and parsed[1].merchant_id == 1
    report = {r.file_name: r for r in ingest_report(files, log).collect()}
    assert "NOTAS.txt" not in report
    assert (report["LCN_01122025_a.dat"].outcome, report["LCN_01122025_a.dat"].rows_loaded,
            report["LCN_01122025_a.dat"].rows_bad) == ("processed", 2, 1)
    assert report["CCN_02122025_b.dat"].outcome == "error"
    assert report["CDN_03122025_c.dat.gz"].outcome == "error"
    assert report["LDN_04122025_d.dat"].outcome == "processed"
    assert report["LDN_04122025_d.dat.gz"].outcome == "skipped"
    assert report["CCN_05122025_e.dat"].outcome == "skipped"
    assert report["XYZ_06122025_f.dat"].outcome == "error"
    assert all((r.message is not None) == (r.outcome == "error") for r in report.values())
    kinds = {r.file_name: (r.kind_strict, r.rejected) for r in detect_file_kind(files).collect()}
    assert kinds["LCN_01122025_a.dat"] == ("LCN", False)
    assert kinds["CDN_03122025_c.dat.gz"] == (None, True)


def test_gzipped_files_are_handed_on_one_at_a_time():
    bodies = [gzip.compress(b"one"), b"not gzip", None, gzip.compress(b"two")]
    batch = pa.RecordBatch.from_pydict({"file_name": ["a", "b", "c", "d"], "body": pa.array(bodies, pa.binary())})
    assert [b.to_pydict() for b in gunzip_batches(1)([batch])] == [
        {"file_name": ["a"], "body": [b"one"]}, {"file_name": ["b"], "body": [None]}, {"file_name": ["c"], "body": [None]}, {"file_name": ["d"], "body": [b"two"]}]
