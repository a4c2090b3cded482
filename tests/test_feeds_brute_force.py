"""Feed framing, parsing and load outcomes equal a plain-Python reading of the same files."""

import datetime as dt
import gzip
import re
import zlib
from collections import Counter

import pytest

from cardrecon.plans.ingest import ingest_report
from cardrecon.sources.feeds import parse_feed
from cardrecon.sources.layouts import LAYOUTS
from cardrecon.tables import Tables
from tests.conftest import data_dir

FEED = re.compile(r"\.(dat|DAT)(\.[gG][zZ])?$")
BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def decoded_lines(name, body):
    raw = bytes(body)
    if re.search(r"(?i)\.gz$", name):
        try:
            raw = gzip.decompress(raw)
        except (OSError, EOFError, zlib.error):
            return None
    text = raw.decode("utf-8", errors="replace")
    return [line for line in re.split(r"\r?\n", text) if not BLANK.match(line)]


def kind_of(name):
    return name.split("_", 1)[0].upper() if "_" in name else None


def century(yy):
    return ("20" if yy < "50" else "19") + yy


def as_date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse_date(t, fmt):
    if t is None:
        return None
    if fmt == "ddMMyyyy":
        if not re.fullmatch(r"[0-9]{7,8}", t):
            return None
        s = t.rjust(8, "0")
        return as_date(s[4:8], s[2:4], s[0:2])
    if fmt in ("ddMMyy", "yyMMdd"):
        if not re.fullmatch(r"[0-9]{5,6}", t):
            return None
        s = t.rjust(6, "0")
        if fmt == "ddMMyy":
            return as_date(century(s[4:6]), s[2:4], s[0:2])
        return as_date(century(s[0:2]), s[2:4], s[4:6])
    if fmt == "dd/MM/yy":
        if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{2}", t):
            return None
        return as_date(century(t[6:8]), t[3:5], t[0:2])
    raise ValueError(fmt)


def parse_line(kind, line):
    out, bad = [], False
    for _, pos, width, typ in LAYOUTS[kind]:
        raw = line[pos - 1:pos - 1 + width].strip(" ") or None
        if typ == "string":
            out.append(raw)
        elif typ in ("int", "long"):
            ok = raw is not None and re.fullmatch(r"[0-9]+", raw) and re.search(r"[1-9]", raw)
            out.append(int(raw) if ok else None)
        else:
            value = parse_date(raw, typ.split(":", 1)[1])
            bad = bad or (raw is not None and value is None)
            out.append(value)
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_parse_and_report_equal_plain_python(spark, scale):
    t = Tables(spark, data_dir(scale))
    files = t.feed_files.collect()
    logged = {r.file_name for r in t.file_log.collect() if r.state == "PROCESADO"}
    parsed = {k: Counter() for k in LAYOUTS}
    considered = [f for f in files if FEED.search(f.file_name)]
    first = {}
    for f in considered:
        logical = re.sub(r"(?i)\.gz$", "", f.file_name)
        key = (f.modified_at, f.file_name)
        first[logical] = min(first.get(logical, key), key)
    report = Counter()
    for f in considered:
        logical = re.sub(r"(?i)\.gz$", "", f.file_name)
        kind = kind_of(f.file_name)
        lines = decoded_lines(f.file_name, f.body)
        if lines is not None and len(lines) >= 3 and kind in LAYOUTS:
            for no, line in enumerate(lines[1:-1], start=2):
                parsed[kind][(f.file_name, no, *parse_line(kind, line)[0])] += 1
        if logical in logged or first[logical] != (f.modified_at, f.file_name):
            report[(f.file_name, logical, kind, "skipped", 0, 0)] += 1
        elif kind not in LAYOUTS or lines is None or len(lines) < 3:
            report[(f.file_name, logical, kind, "error", 0, 0)] += 1
        else:
            bad = sum(parse_line(kind, line)[1] for line in lines[1:-1])
            report[(f.file_name, logical, kind, "processed", len(lines) - 2, bad)] += 1
    for kind in LAYOUTS:
        got = Counter(tuple(r) for r in parse_feed(t.feed_files, kind).collect())
        assert got == parsed[kind], kind
    got = Counter(tuple(r)[:6] for r in ingest_report(t.feed_files, t.file_log).collect())
    assert got == report
