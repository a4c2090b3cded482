"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def digest(columns) -> Column:
    """A number that tells rows apart by these columns; a NULL differs from every value.

    With a row's id beside it, it stands for the whole row: two rows of one id that differ have the same digest in one
    of 2^64 cases.
    """
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])
