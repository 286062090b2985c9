"""Source table schemas and the allowed values of their categorical columns."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for categorical columns. Valid risk ratings are configured in Settings.
ACCOUNT_TYPES = ("RETAIL", "COMMERCIAL", "INSTITUTIONAL", "CORRESPONDENT")
KYC_STATUSES = ("VERIFIED", "PENDING_REVIEW", "EXPIRED")
TRANSACTION_TYPES = ("WIRE", "ACH", "CARD", "CASH_EQUIVALENT", "SECURITIES_SETTLEMENT")

# Maps schema column names to source system column names where they differ.
SOURCE_COLUMN_NAMES = {"txn_time": "timestamp"}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS = _build_schema(
    account_id=StringType(),
    client_name=StringType(),
    account_type=StringType(),
    jurisdiction=StringType(),
    risk_rating=StringType(),
    onboarding_date=DateType(),
    kyc_status=StringType(),
)

LEDGER = _build_schema(
    ledger_seq=LongType(),
    transaction_id=StringType(),
    account_id=StringType(),
    txn_time=TimestampNTZType(),
    amount=DoubleType(),
    currency=StringType(),
    transaction_type=StringType(),
    counterparty_country=StringType(),
    received_at=TimestampNTZType(),
    memo=StringType(),
)

FX_RATES = _build_schema(
    currency=StringType(), usd_rate=DoubleType(), as_of_date=DateType()
)

FX_QUOTES = StructType([*_build_schema(quote_id=LongType()), *FX_RATES])

ACCOUNT_UPDATES = StructType(
    [
        *_build_schema(
            update_id=LongType(),
            effective_at=TimestampNTZType(),
            is_deleted=BooleanType(),
        ),
        *ACCOUNTS,
    ]
)

LEGACY_ACCOUNTS = _build_schema(
    record_seq=LongType(),
    account_id=StringType(),
    client_name=StringType(),
    account_type=StringType(),
    domicile=StringType(),
    risk_rating=StringType(),
    onboarding_date=DateType(),
    kyc_status=StringType(),
)

ACCOUNT_LINKS = _build_schema(
    link_id=LongType(),
    account_id=StringType(),
    linked_account_id=StringType(),
    link_type=StringType(),
)

ACCOUNT_REVIEWS = _build_schema(
    review_id=LongType(),
    account_id=StringType(),
    reviewed_at=TimestampNTZType(),
    escalated=BooleanType(),
)

CSV_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

SCHEMAS_BY_TABLE = {
    "accounts": ACCOUNTS,
    "ledger": LEDGER,
    "fx_rates": FX_RATES,
    "fx_quotes": FX_QUOTES,
    "account_updates": ACCOUNT_UPDATES,
    "legacy_accounts": LEGACY_ACCOUNTS,
    "account_links": ACCOUNT_LINKS,
    "account_reviews": ACCOUNT_REVIEWS,
    "accounts_csv": CSV_LINES,
    "ledger_csv": CSV_LINES,
    "fx_csv": CSV_LINES,
}
