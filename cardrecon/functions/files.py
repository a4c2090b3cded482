"""Facts derived from a landing file's name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrecon.functions.columns import col

# Feed files end in .dat or .DAT, optionally followed by .gz.
FEED_NAME_PATTERN = r"\.(dat|DAT)(\.[gG][zZ])?$"


def is_feed_name(name="file_name") -> Column:
    return col(name).rlike(FEED_NAME_PATTERN)


def logical_name(name="file_name") -> Column:
    """The name without a final .gz (any case)."""
    return F.regexp_replace(col(name), r"(?i)\.gz$", "")


def is_gzipped(name="file_name") -> Column:
    return col(name).rlike(r"(?i)\.gz$")


def file_date(name="file_name") -> Column:
    """Date from the first '_' + eight digits + '_' or '.', read as ddMMyyyy; NULL if none or impossible."""
    digits = F.regexp_extract(col(name), r"_([0-9]{8})[_.]", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "ddMMyyyy")


def kind_from_name(name="file_name") -> Column:
    """Upper-cased text before the first '_'; NULL when the name has none."""
    n = col(name)
    return F.when(F.instr(n, "_") > 0, F.upper(F.substring_index(n, "_", 1)))
