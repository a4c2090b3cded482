"""Unique numbers, auth codes, coupons and merchants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, NO_PARENT_MERCHANT
from cardrecon.functions.columns import col

# A unique number is valid when it is digits only with at least one non-zero digit.
VALID_UNIQUE_PATTERN = r"^[0-9]*[1-9][0-9]*$"
# A unique number is numeric when it is digits only (all zeros allowed).
NUMERIC_PATTERN = r"^[0-9]+$"


def trimmed(c) -> Column:
    return F.trim(col(c))


def is_valid_unique(c) -> Column:
    """True when the trimmed text is a valid unique number; NULL for NULL input."""
    return trimmed(c).rlike(VALID_UNIQUE_PATTERN)


def is_numeric(c) -> Column:
    return trimmed(c).rlike(NUMERIC_PATTERN)


def strip_zeros(c) -> Column:
    """Trimmed text without leading zeros; an empty result is NULL."""
    return F.nullif(F.regexp_replace(trimmed(c), r"^0+", ""), F.lit(""))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when blank."""
    return F.nullif(trimmed(c), F.lit(""))


def as_number(c) -> Column:
    """Digits-only text as decimal(38,0), so 26-digit identifiers compare exactly."""
    t = trimmed(c)
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("decimal(38,0)"))


def report_coupon(unique_no="unique_no", auth_code="auth_code") -> Column:
    """Coupon shown on reports: the valid unique number, else the auth code, both zero-stripped."""
    return F.when(is_valid_unique(unique_no), strip_zeros(unique_no)).otherwise(strip_zeros(auth_code))


def report_coupon_zeros_kept(unique_no="unique_no", auth_code="auth_code") -> Column:
    """As :func:`report_coupon`, but a fallback auth code keeps its leading zeros."""
    return F.when(is_valid_unique(unique_no), strip_zeros(unique_no)).otherwise(blank_to_null(auth_code))


def effective_merchant(kind="kind", merchant_id="merchant_id", parent_merchant_id="parent_merchant_id") -> Column:
    """A credit payout is booked on its parent merchant unless that is missing or the no-parent code."""
    parent = col(parent_merchant_id)
    use_own = parent.isNull() | (parent == F.lit(NO_PARENT_MERCHANT))
    return (F.when(col(kind) == CREDIT_PAYOUT, F.when(use_own, col(merchant_id)).otherwise(parent))
            .otherwise(col(merchant_id)))


def not_excluded(merchant, excluded) -> Column:
    """``merchant NOT IN excluded``: a NULL merchant is dropped too."""
    m = col(merchant)
    cond = m.isNotNull()
    if excluded:
        cond = cond & ~m.isin(list(excluded))
    return cond
