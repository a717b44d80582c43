"""Schemas, keys and rules of the detail tables, marts, report and run log."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(19, 4)
RATE = DecimalType(18, 8)
MONEY = DecimalType(23, 8)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTING = _schema(("oper_date", DateType()), ("credit_account_rk", LongType()), ("debet_account_rk", LongType()),
                  ("credit_amount", AMOUNT), ("debet_amount", AMOUNT), ("load_ts", TimestampType()))
ACCOUNT = _schema(("data_actual_date", DateType()), ("data_actual_end_date", DateType()), ("account_rk", LongType()),
                  ("account_number", StringType()), ("char_type", StringType()), ("currency_rk", LongType()),
                  ("currency_code", StringType()))
BALANCE = _schema(("on_date", DateType()), ("account_rk", LongType()), ("currency_rk", LongType()),
                  ("balance_out", AMOUNT))
RATE_SCHEMA = _schema(("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
                      ("currency_rk", LongType()), ("reduced_cource", RATE), ("code_iso_num", StringType()))
CURRENCY = _schema(("currency_rk", LongType()), ("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
                   ("currency_code", StringType()), ("code_iso_char", StringType()))

# The ledger table has 28 columns; most deliveries hold only the first twelve, listed here.
LEDGER_DELIVERED = [
    ("chapter", StringType()), ("chapter_name", StringType()), ("section_number", IntegerType()),
    ("section_name", StringType()), ("subsection_name", StringType()), ("ledger1_account", IntegerType()),
    ("ledger1_account_name", StringType()), ("ledger_account", IntegerType()), ("ledger_account_name", StringType()),
    ("characteristic", StringType()), ("start_date", DateType()), ("end_date", DateType()),
]
LEDGER_OMITTED = [
    ("is_resident", IntegerType()), ("is_reserve", IntegerType()), ("is_reserved", IntegerType()),
    ("is_loan", IntegerType()), ("is_reserved_assets", IntegerType()), ("is_overdue", IntegerType()),
    ("is_interest", IntegerType()), ("pair_account", StringType()), ("is_rub_only", IntegerType()),
    ("min_term", StringType()), ("min_term_measure", StringType()), ("max_term", StringType()),
    ("max_term_measure", StringType()), ("ledger_acc_full_name_translit", StringType()),
    ("is_revaluation", StringType()), ("is_correct", StringType()),
]
LEDGER = _schema(*LEDGER_DELIVERED, *LEDGER_OMITTED)

TURNOVER = _schema(("on_date", DateType()), ("account_rk", LongType()), ("credit_amount", MONEY),
                   ("credit_amount_rub", MONEY), ("debet_amount", MONEY), ("debet_amount_rub", MONEY))
BALANCE_MART = _schema(("on_date", DateType()), ("account_rk", LongType()), ("balance_out", MONEY),
                       ("balance_out_rub", MONEY))

# The balance mart as it is stored: a row for each stretch of days, both ends included, that share a balance.
BALANCE_PERIODS = _schema(("account_rk", LongType()), ("since", DateType()), ("until", DateType()), ("balance_out", MONEY),
                          ("balance_out_rub", MONEY))
# Balances with the first and last date on which they were known to be that (no last date: still).
KNOWN_BALANCE_MART = _schema(("on_date", DateType()), ("account_rk", LongType()), ("known_from", DateType()), ("known_to", DateType()),
                             ("balance_out", MONEY), ("balance_out_rub", MONEY))
REPORT_MEASURES = [f"{m}_{s}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
                   for s in ("rub", "val", "total")]
REPORT = _schema(("from_date", DateType()), ("to_date", DateType()), ("chapter", StringType()),
                 ("ledger_account", StringType()), ("characteristic", StringType()),
                 *[(m, MONEY) for m in REPORT_MEASURES])
REPORT_KEY = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]

RUN_LOG = _schema(("run_id", StringType()), ("step", StringType()), ("table_name", StringType()),
                  ("status", StringType()), ("rows_loaded", LongType()), ("event_time", TimestampType()),
                  ("message", StringType()))

# Delivered files that have changed the detail tables, and the records of them that were rejected.
DELIVERED_FILE = [("file_id", LongType()), ("feed", StringType()), ("delivered_at", TimestampType())]
APPLIED_FILES = _schema(*DELIVERED_FILE, ("received", LongType()), ("rejected", LongType()), ("inserted", LongType()),
                        ("updated", LongType()))
QUARANTINED_RECORDS = _schema(*DELIVERED_FILE, ("line_no", LongType()), ("cells", ArrayType(StringType())),
                              ("reasons", ArrayType(StringType())))

# Feed name -> (typed schema, declared key).  Postings have no key.
FEEDS = {
    "ft_posting_f": (POSTING, None),
    "md_account_d": (ACCOUNT, ["data_actual_date", "account_rk"]),
    "ft_balance_f": (BALANCE, ["on_date", "account_rk"]),
    "md_exchange_rate_d": (RATE_SCHEMA, ["data_actual_date", "currency_rk"]),
    "md_currency_d": (CURRENCY, ["currency_rk", "data_actual_date"]),
    "md_ledger_account_s": (LEDGER, ["ledger_account", "start_date"]),
}
FEED_ORDER = ["ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d", "md_exchange_rate_d",
              "md_ledger_account_s"]

# Columns a loaded feed may not hold as null.
NOT_NULL = {
    "ft_posting_f": ["oper_date", "credit_account_rk", "debet_account_rk"],
    "md_account_d": [f.name for f in ACCOUNT.fields],
    "ft_balance_f": ["on_date", "account_rk"],
    "md_exchange_rate_d": ["data_actual_date", "currency_rk"],
    "md_currency_d": ["currency_rk", "data_actual_date"],
    "md_ledger_account_s": ["ledger_account", "start_date"],
}

# Text columns of the feeds as delivered (the raw, untyped shape of each file).
RAW_COLUMNS = {
    "ft_posting_f": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "load_ts"],
    "md_account_d": [f.name for f in ACCOUNT.fields],
    "ft_balance_f": ["on_date", "account_rk", "currency_rk", "balance_out"],
    "md_exchange_rate_d": ["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource",
                           "code_iso_num", "line_no"],
    "md_currency_d": [f.name for f in CURRENCY.fields],
    "md_ledger_account_s": LEDGER.names,
}


def table_name(feed: str) -> str:
    """Qualified name of a detail table, as the run log records it."""
    return f"ds.{feed}"


# The columns of each feed's delivered files, in order.
FILE_COLUMNS = {feed: [c for c in names if c not in ("load_ts", "line_no")] for feed, names in RAW_COLUMNS.items()} | {
    "md_ledger_account_s": [name for name, _ in LEDGER_DELIVERED]}
