"""Business parameters with their default values.

Every report takes these as arguments; the defaults below are the values the
back office uses unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Payout and sale kinds: credit sale, debit sale, credit payout, debit payout.
CREDIT_SALE, DEBIT_SALE = "CCN", "CDN"
CREDIT_PAYOUT, DEBIT_PAYOUT = "LCN", "LDN"
SALE_KIND_OF_PAYOUT = {CREDIT_PAYOUT: CREDIT_SALE, DEBIT_PAYOUT: DEBIT_SALE}
FEED_KINDS = (CREDIT_SALE, DEBIT_SALE, CREDIT_PAYOUT, DEBIT_PAYOUT)

# Sale status values and the report buckets they fall into.
APPROVED = "ENCONTRADO"
REPROCESSED = "PROCESADO"
PENDING = "PENDIENTE"
NOT_FOUND = "NO EXISTE"
REPROCESS = "REPROCESO"
REJECTED_STATUSES = (NOT_FOUND, PENDING, REPROCESS)
BUCKETS = {
    "approved": (APPROVED,),
    "reprocessed": (REPROCESSED,),
    "rejected": REJECTED_STATUSES,
}
# Statuses that keep a sale day open (a processed sale does not).
OPEN_DAY_STATUSES = (NOT_FOUND, PENDING, APPROVED, REPROCESS)

# Attempt priority lists used by the different reports.
STATUS_PRIORITY = (REPROCESSED, APPROVED)
EXPORT_PRIORITY = (REPROCESSED,)
CLOSE_PRIORITY = (APPROVED, REPROCESSED)

# Parent merchant code meaning "use the payout's own merchant".
NO_PARENT_MERCHANT = 99999999

NOT_FOUND_NAME = "No encontrado"
NO_PAYER_TEXT = "No se encuentra rut"
DEFAULT_DOC_TYPE = "Z5"
NO_DOC_TYPE_LABEL = "SIN TIPO"
CARD_LABELS = {CREDIT_PAYOUT: "Crédito", DEBIT_PAYOUT: "Débito",
               CREDIT_SALE: "Crédito", DEBIT_SALE: "Débito"}


@dataclass(frozen=True)
class Rates:
    """Acquirer commission rates per payout kind and the tax factor on them."""

    credit: str = "0.0090"
    debit: str = "0.0058"
    tax_factor: str = "1.19"


@dataclass(frozen=True)
class Accounts:
    """Ledger accounts: offset account per document class, default credit merchant account."""

    class_accounts: dict = field(default_factory=lambda: {
        "ZA": "41010001", "ZB": "41010002", "Z5": "41010005"})
    default_credit_merchant_account: str = "11019999"


@dataclass(frozen=True)
class JournalHeader:
    """Fixed fields of a ledger upload entry."""

    blart: str = "CB"
    bukrs: str = "CO01"
    waers: str = "CLP"
    xblnr: str = "ADQUIRENTE"
    bktxt: str = "CARTOLA 01"
    docid: str = "*/"
    debit_key: str = "40"
    credit_key: str = "50"
    text_prefix: str = "ABONO EN CTA CTE. RECAUDACION ADQUIRENTE "


DEFAULT_EXCLUDED_MERCHANTS = (40009998,)
