"""Per-line money rules: commissions, statement period flags, installment balances, document classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.config import (CREDIT_PAYOUT, CREDIT_SALE, DEBIT_PAYOUT, DEBIT_SALE, DEFAULT_DOC_TYPE,
                              Rates)
from cardrecon.functions.codes import is_numeric
from cardrecon.functions.columns import col
from cardrecon.functions.money import round_half_away, rounded


def commissions(kind="kind", amount="amount_minor", rates: Rates = Rates()):
    """(net, gross) commission columns: amount/100 times the kind's rate, gross adds the tax factor.

    Exact decimals, no rounding: net is decimal(24,6) and gross decimal(28,8).
    """
    major = col(amount).cast("decimal(20,0)") / F.lit(100)
    rate = (F.when(col(kind) == CREDIT_PAYOUT, F.lit(rates.credit).cast("decimal(5,4)"))
            .when(col(kind) == DEBIT_PAYOUT, F.lit(rates.debit).cast("decimal(5,4)"))
            .otherwise(F.lit(0).cast("decimal(5,4)")))
    net = (major * rate).cast("decimal(24,6)")
    gross = (net * F.lit(rates.tax_factor).cast("decimal(3,2)")).cast("decimal(28,8)")
    return net, gross


def flag_period(payouts: DataFrame, start, end) -> DataFrame:
    """Flag lines sold or paid in [start, end] and keep those relevant to the statement.

    Kept: either flag set, an all-digit unique number, and for credit a pay date.
    """
    sold = F.coalesce(F.col("sale_date").between(F.lit(start), F.lit(end)), F.lit(False))
    paid = F.coalesce(F.col("pay_date").between(F.lit(start), F.lit(end)), F.lit(False))
    kind_ok = ((F.col("kind") == DEBIT_PAYOUT)
               | ((F.col("kind") == CREDIT_PAYOUT) & F.col("pay_date").isNotNull()))
    return (payouts.withColumn("sold_in_period", sold).withColumn("paid_in_period", paid)
            .filter((F.col("sold_in_period") | F.col("paid_in_period"))
                    & F.coalesce(is_numeric("unique_no"), F.lit(False)) & kind_ok))


def _installment_terms(retention: Column, i: Column, n: Column):
    single = retention == F.lit("0000")
    i_eff = F.when(single, F.lit(1)).otherwise(i)
    n_eff = F.when(single, F.lit(1)).otherwise(n)
    return i_eff, n_eff


def not_below_zero(amount: Column) -> Column:
    """Negative amounts as 0; a missing amount stays missing (``greatest`` would turn it into 0)."""
    return F.when(amount < 0, F.lit(0).cast("long")).otherwise(amount)


def owed_prorata(sale_minor: Column, payout_minor: Column, i: Column, n: Column, retention: Column) -> Column:
    """What is still owed after installment i of n, pro rata: sale * (n - i) / n, rounded.

    Retention code '0000' means 1 of 1; no n owes 0; a NULL i counts as 0; never below 0.
    """
    i_eff, n_eff = _installment_terms(retention, i, n)
    installment = rounded(payout_minor)
    sale = F.coalesce(rounded(sale_minor), installment * n_eff)
    share = F.try_divide(sale.cast("decimal(20,0)") * (n_eff - F.coalesce(i_eff, F.lit(0))), n_eff)
    return F.when(n_eff.isNull(), F.lit(0).cast("long")).otherwise(not_below_zero(round_half_away(share)))


def owed_cumulative(sale_minor: Column, payout_minor: Column, i: Column, n: Column, retention: Column) -> Column:
    """What is still owed after installment i, cumulatively: sale - i * installment.

    Retention code '0000' or a missing n means 1 of 1; an owed amount of 1 or less is 0.
    """
    i_eff, n_eff = _installment_terms(retention, i, n)
    missing_n = n_eff.isNull()
    i_c = F.when(missing_n, F.lit(1)).otherwise(i_eff)
    n_c = F.when(missing_n, F.lit(1)).otherwise(n_eff)
    installment = rounded(payout_minor)
    sale = F.coalesce(rounded(sale_minor), installment * n_c)
    owed = not_below_zero(sale - i_c * installment)
    return F.when(owed <= 1, F.lit(0).cast("long")).otherwise(owed)


def doc_class(kind: Column, doc_type: Column) -> Column:
    """Accounting class of a document type; a missing type counts as Z5.

    Credit: Z5 and ZA stay, the rest become ZB.  Debit: ZC becomes ZA, the rest stay.
    """
    d = F.coalesce(doc_type, F.lit(DEFAULT_DOC_TYPE))
    credit = kind.isin(CREDIT_SALE, CREDIT_PAYOUT)
    debit = kind.isin(DEBIT_SALE, DEBIT_PAYOUT)
    return (F.when(credit, F.when(d.isin("Z5", "ZA"), d).otherwise(F.lit("ZB")))
            .when(debit, F.when(d == "ZC", F.lit("ZA")).otherwise(d)))
