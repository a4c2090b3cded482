"""Dates as they arrive in the feeds: five text encodings, sometimes missing a leading zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrecon.functions.columns import col


def _century(yy: Column) -> Column:
    # Two-digit years 00-49 are 20xx and 50-99 are 19xx.
    return F.when(yy < F.lit("50"), F.concat(F.lit("20"), yy)).otherwise(F.concat(F.lit("19"), yy))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat(y, m, d), "yyyyMMdd")


def parse_date(c, fmt: str) -> Column:
    """Parse trimmed date text in one of the feed formats; anything else or an impossible date is NULL.

    Formats: ``yyMMdd``, ``ddMMyy``, ``ddMMyyyy``, ``dd/MM/yy`` and ``yyyyMMdd``.  A value one
    digit short of its width gets the lost leading zero back.
    """
    t = F.trim(col(c))
    if fmt == "ddMMyyyy":
        s = F.when(t.rlike(r"^[0-9]{7,8}$"), F.lpad(t, 8, "0"))
        return _ymd(F.substring(s, 5, 4), F.substring(s, 3, 2), F.substring(s, 1, 2))
    if fmt == "ddMMyy":
        s = F.when(t.rlike(r"^[0-9]{5,6}$"), F.lpad(t, 6, "0"))
        return _ymd(_century(F.substring(s, 5, 2)), F.substring(s, 3, 2), F.substring(s, 1, 2))
    if fmt == "yyMMdd":
        s = F.when(t.rlike(r"^[0-9]{5,6}$"), F.lpad(t, 6, "0"))
        return _ymd(_century(F.substring(s, 1, 2)), F.substring(s, 3, 2), F.substring(s, 5, 2))
    if fmt == "dd/MM/yy":
        s = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"), t)
        return _ymd(_century(F.substring(s, 7, 2)), F.substring(s, 4, 2), F.substring(s, 1, 2))
    if fmt == "yyyyMMdd":
        s = F.when(t.rlike(r"^[0-9]{8}$"), t)
        return F.try_to_date(s, "yyyyMMdd")
    raise ValueError(f"unknown date format {fmt!r}")


def process_date_format(kind: str) -> str:
    """Format of the raw process date of a payout kind."""
    return {"LCN": "ddMMyyyy", "LDN": "ddMMyy"}[kind]
