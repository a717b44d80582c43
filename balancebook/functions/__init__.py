"""Column expressions: text parsing and cleaning, and the ledger's scalar rules."""

from balancebook.functions.ledger import (
    ACTIVE,
    LOCAL_CURRENCY_CODES,
    PASSIVE,
    convert_to_local,
    is_local_currency,
    ledger_prefix,
    reporting_period,
    signed_movement,
    to_money,
)
from balancebook.functions.parsing import (
    NULL_TOKENS,
    clean_currency_code,
    clean_iso_code,
    is_null_token,
    parse_date,
    parse_decimal,
    trim_ws,
)

__all__ = [
    "ACTIVE", "PASSIVE", "LOCAL_CURRENCY_CODES", "NULL_TOKENS", "clean_currency_code", "clean_iso_code",
    "convert_to_local", "is_local_currency", "is_null_token", "ledger_prefix", "parse_date",
    "parse_decimal", "reporting_period", "signed_movement", "to_money", "trim_ws",
]
