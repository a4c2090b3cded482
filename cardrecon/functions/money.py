"""Money in hundredths (``long``) converted to major units without floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrecon.functions.columns import col


def units(c) -> Column:
    """amount div 100, truncated toward zero."""
    return _div(col(c), 100)


def _div(c: Column, d: int) -> Column:
    # Spark's integral division truncates toward zero, as the ledger does.
    return F.call_function("div", c, F.lit(d))


def truncated_share(c, parts) -> Column:
    """amount div parts, truncated toward zero."""
    return F.call_function("div", col(c), col(parts))


def rounded(c) -> Column:
    """amount / 100 rounded half away from zero, as a long."""
    return F.round(col(c).cast("decimal(20,0)") / F.lit(100), 0).cast("long")


def exact(c, precision: int = 15) -> Column:
    """amount / 100 with two decimals; the division by 100 is exact."""
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def round_half_away(c) -> Column:
    """Round a decimal to a whole number, half away from zero, as a long."""
    return F.round(c, 0).cast("long")
