"""Card-payment reconciliation and settlement analytics on Spark.

The package loads an acquirer's fixed-width sale and payout feeds, reconciles
sales against ERP payments through a coupon, matches each payout line back to
its sale and produces the treasury, receivables and accounting reports built
on those matches.  Every operator is a function from DataFrames to a
DataFrame; nothing collects fact rows to the Spark driver.
"""

__all__ = ["config", "tables"]
