"""Declared schemas of every input table and of the two ledgers."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
DT = T.DateType()
B = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MAIL_MESSAGE = struct(
    ("id", S),
    ("subject", S),
    ("from", struct(("emailAddress", struct(("name", S), ("address", S))))),
    ("receivedDateTime", S),
    ("hasAttachments", B),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "mail_pages": struct(
        ("export_id", L),
        ("mailbox", S),
        ("page_no", I),
        ("fetched_at", TS),
        ("next_link", S),
        ("value", T.ArrayType(MAIL_MESSAGE)),
    ),
    "mail_attachments": struct(
        ("mailbox", S),
        ("message_id", S),
        ("attachment_id", S),
        ("odata_type", S),
        ("name", S),
        ("content_type", S),
        ("content_bytes", S),
        ("source_url", S),
        ("content_location", S),
        ("item_json", S),
        ("size", L),
    ),
    "routing_rules": struct(
        ("rule_order", I),
        ("counterparty", S),
        ("emails", T.ArrayType(S)),
        ("domains", T.ArrayType(S)),
        ("subject", S),
        ("subject_list", T.ArrayType(S)),
        ("filenames", T.ArrayType(S)),
    ),
    "fx_quotes": struct(("quote_date", DT), ("ticker", S), ("close", D)),
    "bank_accounts": struct(
        ("bank_code", S),
        ("fund_code", S),
        ("fund_name", S),
        ("account", S),
        ("entity", S),
        ("table_page", I),
    ),
    "statement_files": struct(
        ("file_id", L),
        ("bank_code", S),
        ("filename", S),
        ("mailbox", S),
        ("message_id", S),
        ("attachment_id", S),
        ("received_at", TS),
        ("size_bytes", L),
    ),
    "sheet_rows": struct(
        ("file_id", L),
        ("sheet_name", S),
        ("page_no", I),
        ("table_no", I),
        ("row_no", L),
        ("cells", T.ArrayType(S)),
        ("error", S),
    ),
    "page_texts": struct(("file_id", L), ("page_no", I), ("text", S)),
    "csv_bodies": struct(("file_id", L), ("body", S), ("encoding", S)),
    "file_manifest": struct(
        ("date", DT),
        ("bank_code", S),
        ("fund_code", S),
        ("kind", S),
        ("filename", S),
        ("written_at", TS),
    ),
    "legacy_cash": struct(
        ("fund", S),
        ("acc_number", S),
        ("date", DT),
        ("bank", S),
        ("currency", S),
        ("type", S),
        ("amount_in_ccy", D),
        ("amount_in_eur", D),
    ),
    "legacy_collateral": struct(
        ("date", DT),
        ("fund", S),
        ("acc_number", S),
        ("bank", S),
        ("currency", S),
        ("total_collat", D),
        ("im", D),
        ("vm", D),
        ("requirement", D),
        ("net_excess_deficit", D),
    ),
}

CASH_LEDGER = struct(
    ("fund", S),
    ("account", S),
    ("date", DT),
    ("bank", S),
    ("currency", S),
    ("type", S),
    ("amount_ccy", D),
    ("fx_rate", D),
    ("amount_eur", D),
)

COLLATERAL_LEDGER = struct(
    ("fund", S),
    ("account", S),
    ("date", DT),
    ("bank", S),
    ("currency", S),
    ("total", D),
    ("im", D),
    ("vm", D),
    ("requirement", D),
    ("net_excess", D),
)

LEDGERS = {"cash": CASH_LEDGER, "collateral": COLLATERAL_LEDGER}

# Columns that every statement-level row carries next to its ledger columns.
STATEMENT_KEY = ("date", "fund_code", "bank_code", "kind")

# Columns a stored history adds to the ledger columns: partitions and arrival order.
HISTORY_EXTRA = struct(("batch_seq", L), ("fund_code", S), ("month", S))


def history_schema(kind: str) -> T.StructType:
    """Stored layout of a ledger history: ledger columns, arrival sequence, partitions."""
    return T.StructType(list(LEDGERS[kind].fields) + list(HISTORY_EXTRA.fields))


def ledger_columns(kind: str) -> list[str]:
    return [f.name for f in LEDGERS[kind].fields]
