"""Fixed-width record layouts of the four acquirer feeds.

Each field is (column, 1-based position, width, type).  Types: ``string``, ``int``,
``long`` or ``date:<format>`` with a format understood by
:func:`cardrecon.functions.dates.parse_date`.
"""

from __future__ import annotations

# Credit sales (CCN): 34 fields, 278 characters.
CREDIT_SALES = [
    ("record_type", 1, 2, "string"), ("message_type", 3, 4, "int"), ("txn_code", 7, 2, "int"),
    ("sequence_no", 9, 12, "string"), ("sale_date", 21, 6, "date:yyMMdd"), ("sale_time", 27, 6, "string"),
    ("institution", 33, 4, "string"), ("merchant_id", 37, 8, "long"), ("merchant_name", 45, 20, "string"),
    ("card_no", 65, 19, "string"), ("amount_minor", 84, 13, "long"), ("tip_minor", 97, 9, "long"),
    ("installment_type", 106, 1, "int"), ("installments", 107, 2, "int"), ("response_code", 109, 3, "int"),
    ("auth_code", 112, 8, "string"), ("terminal", 120, 16, "string"), ("register_id", 136, 16, "string"),
    ("receipt_no", 152, 10, "string"), ("track2_flag", 162, 1, "string"), ("local_sale_date", 163, 6, "string"),
    ("local_sale_time", 169, 6, "string"), ("pay_date", 175, 6, "date:yyMMdd"), ("reject_code", 181, 3, "string"),
    ("reject_text", 184, 20, "string"), ("installment_value", 204, 9, "long"), ("rate", 213, 4, "int"),
    ("unique_no", 217, 26, "string"), ("currency_type", 243, 1, "int"), ("merchant_id_2", 244, 8, "long"),
    ("service_code", 252, 20, "string"), ("vci", 272, 4, "string"), ("grace_month", 276, 1, "string"),
    ("grace_period", 277, 2, "string"),
]

# Debit sales (CDN): 22 fields, 222 characters.
DEBIT_SALES = [
    ("record_type", 1, 2, "string"), ("message_type", 3, 4, "int"), ("txn_code", 7, 2, "int"),
    ("sale_date", 9, 6, "date:yyMMdd"), ("sale_time", 15, 6, "string"), ("merchant_id", 21, 12, "long"),
    ("merchant_name", 33, 20, "string"), ("card_no", 53, 19, "string"), ("amount_minor", 72, 13, "long"),
    ("amount_2", 85, 13, "string"), ("tip_minor", 98, 9, "long"), ("response_code", 107, 3, "int"),
    ("auth_code", 110, 8, "string"), ("terminal", 118, 16, "string"), ("register_id", 134, 16, "string"),
    ("receipt_no", 150, 10, "string"), ("pay_date", 160, 6, "date:yyMMdd"), ("ident", 166, 2, "string"),
    ("merchant_id_2", 168, 8, "long"), ("service_code", 176, 20, "string"), ("unique_no", 196, 26, "string"),
    ("prepaid", 222, 1, "string"),
]

# Credit payouts (LCN): 25 fields, 229 characters.
CREDIT_PAYOUTS = [
    ("merchant_id", 1, 8, "long"), ("process_date", 9, 8, "string"), ("sale_date", 17, 8, "date:ddMMyyyy"),
    ("micr", 25, 8, "string"), ("card_no", 33, 19, "string"), ("brand", 52, 2, "string"),
    ("amount_minor", 54, 11, "long"), ("currency", 65, 1, "int"), ("txn_type", 66, 2, "string"),
    ("retention_code", 68, 4, "string"), ("parent_merchant_id", 72, 8, "long"), ("pay_date", 80, 8, "date:ddMMyyyy"),
    ("unique_no", 88, 26, "string"), ("auth_code", 114, 6, "string"), ("installment_no", 120, 2, "int"),
    ("vci", 122, 4, "int"), ("ceic", 126, 11, "long"), ("caeica", 137, 11, "long"), ("deic", 148, 11, "long"),
    ("dcaeica", 159, 11, "long"), ("installments", 170, 2, "int"), ("bank_name", 172, 35, "string"),
    ("bank_account_type", 207, 2, "string"), ("bank_account_no", 209, 18, "string"),
    ("bank_account_currency", 227, 3, "string"),
]

# Debit payouts (LDN): 20 fields, 215 characters.
DEBIT_PAYOUTS = [
    ("merchant_id", 1, 8, "long"), ("process_date", 9, 6, "string"), ("sale_date", 15, 6, "date:ddMMyy"),
    ("auth_code", 21, 6, "string"), ("card_no", 27, 19, "string"), ("amount_minor", 46, 13, "long"),
    ("txn_type", 59, 2, "string"), ("cpri", 61, 8, "string"), ("brand", 69, 2, "string"),
    ("pay_date", 71, 8, "date:dd/MM/yy"), ("unique_no", 79, 26, "string"), ("ceic", 105, 13, "long"),
    ("cad_cadiva", 118, 13, "string"), ("deic", 131, 13, "long"), ("dcoad_ivcom", 144, 13, "string"),
    ("prepaid", 157, 1, "string"), ("bank_name", 158, 35, "string"), ("bank_account_type", 193, 2, "string"),
    ("bank_account_no", 195, 18, "string"), ("bank_account_currency", 213, 3, "string"),
]

LAYOUTS = {"CCN": CREDIT_SALES, "CDN": DEBIT_SALES, "LCN": CREDIT_PAYOUTS, "LDN": DEBIT_PAYOUTS}
