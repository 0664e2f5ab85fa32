"""Business parameters of the consolidation.

These are the fixed values the bank layouts and the market data rely on.
Account numbers, senders and fund names are data (``bank_accounts``,
``routing_rules``), never constants here.
"""

from __future__ import annotations

# Bank codes, in routing-rule order.
BANKS = ("MS", "GS", "SAXO", "EDB", "UBS")

# Statement kinds.
CASH = "cash"
COLLATERAL = "collateral"
KINDS = (CASH, COLLATERAL)

# FX tickers requested for each day: units of the quoted currency per 1 EUR.
FX_PAIRS = ("EURUSD=X", "EURCHF=X", "EURGBP=X", "EURJPY=X", "EURAUD=X")

# Bank display names written into the ledgers where the statement carries none.
SAXO_BANK_NAME = "Saxo Bank"
EDB_BANK_NAME = "EDB"
UBS_BANK_NAME = "UBS AG"

# Cash rows of MS, SAXO and UBS statements are held positions.
HELD = "Held"

# Account placeholders used by collateral rows when no account is configured.
DEFAULT_COLLATERAL_ACCOUNT = "000000000"
UBS_COLLATERAL_ACCOUNT = "CASH-EUR"

# EDB allow-lists per statement kind: (allowed TYPE values, allowed DESCRIPTION values).
EDB_ALLOWED = {
    CASH: (("CURRENT",), ("COLLATERAL BALANCE", "INITIAL MARGIN")),
    COLLATERAL: (("CURRENT", "COLLATERAL"), ("COLLATERAL BALANCE", "INITIAL MARGIN", "VARIATION MARGIN")),
}
# EDB collateral measures: description summed into the total, and into initial margin.
EDB_TOTAL_DESCRIPTION = "COLLATERAL BALANCE"
EDB_IM_DESCRIPTION = "INITIAL MARGIN"

# File-name tokens per (bank, kind).  SAXO and EDB send one file for both kinds.
KIND_TOKENS = {
    ("MS", CASH): "CashActivity",
    ("MS", COLLATERAL): "MarginSummary",
    ("GS", CASH): "CASH_POSITIONS",
    ("GS", COLLATERAL): "COLLATERAL_STATEMENT",
    ("SAXO", CASH): "AccountStatement",
    ("SAXO", COLLATERAL): "AccountStatement",
    ("UBS", CASH): "Holdings",
    ("UBS", COLLATERAL): "Collateral",
}

# Date layouts (Spark notation) that statement file names carry.
NAME_DATE_LAYOUTS = {
    "MS": "yyyyMMdd",
    "GS": "dd_MMM_yyyy",
    "SAXO": "dd-MM-yyyy",
    "EDB": "yyyyMMdd",
}
# Regexes that find candidate date tokens of those layouts inside a name.
NAME_DATE_TOKENS = {
    "yyyyMMdd": r"(?=(\d{8}))",
    "dd_MMM_yyyy": r"(?=(\d{2}_[A-Za-z]{3}_\d{4}))",
    "dd-MM-yyyy": r"(?=(\d{2}-\d{2}-\d{4}))",
}
# UBS holdings print the statement date at the top of the sheet in this layout.
UBS_HEADER_DATE_LAYOUT = "MMM d, yyyy"
# UBS collateral sheets end their name with the statement date in this layout.
UBS_SHEET_DATE_LAYOUT = "yyyyMMdd"

# GS cash: number of banner rows above the header row.
GS_CASH_HEADER_ROW = 9

# GS collateral: labelled fields on the first PDF page, and their output names.
GS_TEXT_FIELDS = (
    ("Reference ccy", "reference_ccy"),
    ("Total Collateral", "total_collateral"),
    ("CP Initial Margin", "cp_initial_margin"),
    ("Total Requirement", "total_requirement"),
    ("Total Exposure", "total_exposure"),
    ("Exposure (VM)", "exposure_vm"),
)

# MS collateral: row labels of the margin table, and their output names.
MS_TABLE_LABELS = (
    ("Customer Balances", "customer_balances"),
    ("Upfront Amount Rec / (Pay)", "upfront_amount"),
    ("Net MTM", "net_mtm"),
)
# MS collateral: candidate tables have at least this many columns and fewer rows than this.
MS_TABLE_MIN_COLUMNS = 2
MS_TABLE_MAX_ROWS = 25

# UBS collateral: first cell text of the summary row, and the fields its
# non-null cells map to, in order.
UBS_MARKER = "Netted"
UBS_MARKER_FIELDS = (
    "currency",
    "mtm_value",
    "client_initial_margin",
    "total_requirement",
    "collateral_held",
    "collateral_pledged",
    "net_excess_deficit",
)

# Why a statement's file gives no ledger rows, in the order in which the reasons are looked for.
FAILURE_REASONS = ("decode_error", "no_table", "no_marker", "no_allowed_row", "unconvertible_row", "null_operand")

# Characters that make up box-drawing border lines of PDF text.
BOX_DRAWING_CHARS = "┌┐└┘╞╡═╬─│"

# Characters that mark a routing subject as a regular expression.
REGEX_META_CHARS = ".*+?[]()|{}^$\\"

# Regex that finds the first e-mail address in a lower-cased sender.
EMAIL_PATTERN = r"([^\s<>@]+@[^\s<>@]+)"

# Routing scores.
SCORE_EMAIL = 100
SCORE_DOMAIN = 80
SCORE_NONE = -1
UNMATCHED = "UNMATCHED"

# Excel's row limit per sheet; exports split larger groups.
EXCEL_MAX_ROWS = 1_048_576
