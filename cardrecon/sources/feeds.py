"""Parsing fixed-width detail lines into typed columns, driven by the layout tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.dates import parse_date
from cardrecon.functions.files import kind_from_name
from cardrecon.sources.landing import read_framed_lines
from cardrecon.sources.layouts import LAYOUTS


def _raw_field(text: Column, pos: int, width: int) -> Column:
    """Trimmed text of a field; blank (or past the end of a short line) is NULL."""
    return F.nullif(F.trim(F.substring(text, pos, width)), F.lit(""))


def _typed(raw: Column, typ: str) -> Column:
    if typ == "string":
        return raw
    if typ in ("int", "long"):
        ok = raw.rlike(r"^[0-9]+$") & raw.rlike(r"[1-9]")
        return F.when(ok, raw.try_cast(typ))
    if typ.startswith("date:"):
        return parse_date(raw, typ.split(":", 1)[1])
    raise ValueError(typ)


def bad_date_expr(kind: str, text) -> Column:
    """True when a date field of the ``kind`` layout is non-blank but not a valid date.

    ``text`` may be a column name or a Column (such as a lambda variable over an array).
    """
    t = F.col(text) if isinstance(text, str) else text
    bad = F.lit(False)
    for _, pos, width, typ in LAYOUTS[kind]:
        if typ.startswith("date:"):
            raw = _raw_field(t, pos, width)
            bad = bad | (raw.isNotNull() & _typed(raw, typ).isNull())
    return bad


def bad_date_any_kind(kind="kind", text="text") -> Column:
    """:func:`bad_date_expr` chosen by each line's kind, so every kind is checked in one pass."""
    k = F.col(kind) if isinstance(kind, str) else kind
    out = F.lit(False)
    for name in LAYOUTS:
        out = F.when(k == name, bad_date_expr(name, text)).otherwise(out)
    return out


def parse_lines(lines: DataFrame, kind: str, text: str = "text", keep=("file_name", "line_no"),
                with_bad_flag: bool = False) -> DataFrame:
    """One typed row per detail line of a feed kind.

    With ``with_bad_flag``, adds ``bad_date``: a non-blank date field that parses to NULL.
    """
    layout = LAYOUTS[kind]
    t = F.col(text)
    cols = [F.col(c) for c in keep]
    bad = F.lit(False)
    for name, pos, width, typ in layout:
        raw = _raw_field(t, pos, width)
        value = _typed(raw, typ)
        cols.append(value.alias(name))
        if typ.startswith("date:"):
            bad = bad | (raw.isNotNull() & value.isNull())
    if with_bad_flag:
        cols.append(bad.alias("bad_date"))
    return lines.select(*cols)


def parse_feed(files: DataFrame, kind: str) -> DataFrame:
    """Detail lines of the files whose name says ``kind``, parsed per that kind's layout."""
    lines = read_framed_lines(files.filter(kind_from_name() == kind))
    return parse_lines(lines, kind)


def parse_credit_sales(files: DataFrame) -> DataFrame:
    return parse_feed(files, "CCN")


def parse_debit_sales(files: DataFrame) -> DataFrame:
    return parse_feed(files, "CDN")


def parse_credit_settlements(files: DataFrame) -> DataFrame:
    return parse_feed(files, "LCN")


def parse_debit_settlements(files: DataFrame) -> DataFrame:
    return parse_feed(files, "LDN")
