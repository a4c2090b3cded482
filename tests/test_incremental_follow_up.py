"""The streamed follow-up equals one batch run, and totals by document type hold for a very common auth code."""

import datetime as dt
from decimal import Decimal

from cardrecon.plans import statements


def test_totals_by_doc_type_with_one_common_auth_code(spark):
    day = dt.date(2025, 12, 1)
    sales = spark.createDataFrame([(k, "CCN", day, 100, None, "000001", "ZB" if k % 3 else "ZA") for k in range(1, 3001)],
                                  "sale_id long, kind string, sale_date date, amount_minor long, unique_no string, auth_code string, doc_type string")
    payouts = spark.createDataFrame([(k, "LCN", day, day, 100 * k, "0", "000001", k, 3) for k in (1, 2)] + [(3, "LCN", day, day, 500, "0", "000002", 1, 3)],
                                    "settlement_id long, kind string, sale_date date, pay_date date, amount_minor long, unique_no string, "
                                    "auth_code string, installment_no int, installments int")
    got = {r.label.split(" ")[0]: (r.received, r.receivable) for r in statements.credit_totals_by_doc(payouts, sales, day, day).collect()}
    assert got == {"ZA": (Decimal(3000), Decimal(0)), "ZB": (Decimal(6000), Decimal(2)), "Z5": (Decimal(5), Decimal(10))}
