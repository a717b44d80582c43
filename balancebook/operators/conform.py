"""Typing and validation of the six feeds as the detail layer holds them.

Each ``conform_*`` takes the feed as delivered (text dates and amounts) and
returns a :class:`Conformed`: the typed rows, and a quarantine of the rows it
could not accept with the first reason that applies.  The work is one
projection per feed plus, where a rule spans rows (repeated keys, overlapping
versions, first-sent rate), one window over the key, so it partitions on the
key and never gathers a feed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from balancebook.functions.parsing import (
    clean_currency_code,
    clean_iso_code,
    decimal_ok,
    parse_date,
    parse_decimal,
    try_cast,
)
from balancebook.schemas import LEDGER, RAW_COLUMNS

REASON = "reason"
# Column with each row's place in the delivered files, for feeds whose order matters.
FILE_ORDER = "file_order"


@dataclass
class Conformed:
    """Typed rows of a feed, its quarantine, and rows dropped as repeats of a key."""

    rows: DataFrame
    quarantine: DataFrame
    dropped: DataFrame | None = None
    raw: DataFrame | None = field(default=None, repr=False)
    # For single-pass loads: every typed row with its ``reason``, and the output columns of kept rows.
    flagged: DataFrame | None = field(default=None, repr=False)
    out: list | None = field(default=None, repr=False)

    def counts(self) -> dict[str, int]:
        """Rows read, kept, quarantined and dropped; one aggregation each, no data to the driver."""
        out = {
            "read": self.raw.count() if self.raw is not None else None,
            "kept": self.rows.count(),
            "quarantined": self.quarantine.count(),
        }
        out["dropped"] = self.dropped.count() if self.dropped is not None else 0
        return out


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, NULL when every check passes."""
    return F.coalesce(*[F.when(bad, F.lit(label)) for bad, label in checks])


def _as_long(c: str) -> tuple[Column, Column]:
    value = try_cast(F.col(c), "bigint")
    return value, F.col(c).isNull() | value.isNotNull()


def _as_int(c: str) -> tuple[Column, Column]:
    value = try_cast(F.col(c), "int")
    return value, F.col(c).isNull() | value.isNotNull()


def _date_check(c: str, layout: str, required: bool = True) -> tuple[Column, list[tuple[Column, str]]]:
    value = parse_date(F.col(c), layout)
    checks = []
    if required:
        checks = [(F.col(c).isNull(), f"not_null:{c}"), (F.col(c).isNotNull() & value.isNull(), f"bad_date:{c}")]
    return value, checks


def _split(typed: DataFrame, raw_cols: list[str], out_cols: list[Column]) -> tuple[DataFrame, DataFrame]:
    rows = typed.where(F.col(REASON).isNull()).select(*out_cols)
    quarantine = typed.where(F.col(REASON).isNotNull()).select(*[F.col(c) for c in raw_cols], F.col(REASON))
    return rows, quarantine


def _raw_text(raw: DataFrame, feed: str) -> list[str]:
    return [c for c in RAW_COLUMNS[feed] if c in raw.columns]


# The ``*_row_checks`` give a feed's typed columns and the rules that each row must pass, every rule
# as (flag, name).  Loading, quarantine and validation all judge rows by them.

def posting_row_checks(parsed: bool = False) -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    """Typed posting columns and the rules; with ``parsed`` these read the typed columns ``_<name>`` instead of parsing again."""
    typed = {"oper_date": parse_date("oper_date", "dmy"), "credit_account_rk": try_cast("credit_account_rk", "bigint"),
             "debet_account_rk": try_cast("debet_account_rk", "bigint"),
             "credit_amount": parse_decimal("credit_amount", 19, 4)[0], "debet_amount": parse_decimal("debet_amount", 19, 4)[0]}
    value = {name: F.col(f"_{name}") if parsed else column for name, column in typed.items()}
    day, amounts, accounts = F.col("oper_date"), ("credit_amount", "debet_amount"), ("credit_account_rk", "debet_account_rk")
    return typed, [(day.isNull(), "not_null:oper_date"), (day.isNotNull() & value["oper_date"].isNull(), "bad_date:oper_date"),
                   *[(~decimal_ok(c, value[c]), f"bad_number:{c}") for c in amounts],
                   *[(F.col(c).isNotNull() & value[c].isNull(), f"bad_number:{c}") for c in accounts]]


def conform_postings(raw: DataFrame) -> Conformed:
    """Postings: day-month-year dates, exact amounts at scale 4, null tokens as NULL.

    A repeated row is a real second posting and is kept.
    """
    cols = _raw_text(raw, "ft_posting_f")
    typed_cols, checks = posting_row_checks(parsed=True)
    typed_cols["load_ts"] = try_cast(F.col("load_ts"), "timestamp")
    # Inlined, each text is parsed once; a plain projection would be repeated in the filters on the reason.
    text = ("oper_date", "credit_amount", "debet_amount")
    parsed = raw.select(*cols, *[v.alias("_" + k) for k, v in typed_cols.items() if k not in text],
                        F.inline(F.array(F.struct(*[typed_cols[k].alias("_" + k) for k in text]))))
    typed = parsed.withColumn(REASON, _first_reason(*checks))
    out = [F.col("_" + k).alias(k) for k in typed_cols]
    rows, quarantine = _split(typed, cols, out)
    return Conformed(rows, quarantine, raw=raw, flagged=typed, out=out)


def account_row_checks() -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    """Typed account-version columns and the per-row rules they must pass."""
    start, start_checks = _date_check("data_actual_date", "ymd")
    end, end_checks = _date_check("data_actual_end_date", "ymd")
    rk, rk_ok = _as_long("account_rk")
    cur, cur_ok = _as_long("currency_rk")
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in
              ("account_rk", "account_number", "char_type", "currency_rk", "currency_code")]
    checks += start_checks + end_checks + [
        (~rk_ok, "bad_number:account_rk"), (~cur_ok, "bad_number:currency_rk"),
        (end < start, "bad_interval"),
        (F.length("account_number") > 20, "too_long:account_number"),
        (F.length("char_type") > 1, "too_long:char_type"),
        (F.length("char_type") < 1, "empty:char_type"),
        (F.length("currency_code") > 3, "too_long:currency_code"),
    ]
    typed = {"data_actual_date": start, "data_actual_end_date": end, "account_rk": rk,
             "account_number": F.col("account_number"), "char_type": F.col("char_type"),
             "currency_rk": cur, "currency_code": F.col("currency_code")}
    return typed, checks


ACCOUNT_COLUMNS = ["data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
                   "currency_rk", "currency_code"]


def overlap_flags(versions: DataFrame) -> DataFrame:
    """Adds ``_overlaps``: true on every version of an account whose versions share a day.

    One window per account ordered by start: a version overlaps an earlier one
    when the largest end seen so far reaches its start.
    """
    by_start = Window.partitionBy("account_rk").orderBy("data_actual_date", "data_actual_end_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("account_rk")
    hit = F.max("data_actual_end_date").over(by_start) >= F.col("data_actual_date")
    return (versions.withColumn("_hit", F.coalesce(hit, F.lit(False)))
            .withColumn("_overlaps", F.max("_hit").over(whole)).drop("_hit"))


def conform_accounts(raw: DataFrame) -> Conformed:
    """Account versions: row rules, exact repeats once, then whole accounts with overlapping versions rejected."""
    cols = _raw_text(raw, "md_account_d")
    typed_cols, checks = account_row_checks()
    # Exact repeats are removed with map-side pre-aggregation, so a large group of copies never
    # reaches one task whole; the overlap window then shuffles distinct versions by account.
    typed = raw.dropDuplicates(cols).select(
        *[F.col(c) for c in cols],
        *[v.alias("_" + k) for k, v in typed_cols.items()],
        _first_reason(*checks).alias(REASON),
    )
    valid = typed.where(F.col(REASON).isNull())
    # The raw text rides along under a prefix so rejected versions can be quarantined as sent.
    versions = valid.select(*[F.col(c).alias("_raw_" + c) for c in cols],
                            *[F.col("_" + k).alias(k) for k in ACCOUNT_COLUMNS])
    flagged = overlap_flags(versions)
    rows = flagged.where(~F.col("_overlaps")).select(*ACCOUNT_COLUMNS)
    overlapped = flagged.where(F.col("_overlaps")).select(
        *[F.col("_raw_" + c).alias(c) for c in cols], F.lit("overlap").alias(REASON))
    bad = typed.where(F.col(REASON).isNotNull()).select(*[F.col(c) for c in cols], F.col(REASON))
    return Conformed(rows, bad.unionByName(overlapped), raw=raw)


def balance_row_checks() -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    on_date, date_checks = _date_check("on_date", "dmy_dot")
    balance, balance_ok = parse_decimal("balance_out", 19, 4)
    rk, rk_ok = _as_long("account_rk")
    cur, cur_ok = _as_long("currency_rk")
    typed = {"on_date": on_date, "account_rk": rk, "currency_rk": cur, "balance_out": balance}
    return typed, [*date_checks, (F.col("account_rk").isNull(), "not_null:account_rk"),
                   (~rk_ok, "bad_number:account_rk"), (~cur_ok, "bad_number:currency_rk"),
                   (~balance_ok, "bad_number:balance_out")]


def conform_balances(raw: DataFrame) -> Conformed:
    """Balance snapshots: day.month.year dates, exact balances; a key held by several distinct rows is rejected."""
    cols = _raw_text(raw, "ft_balance_f")
    typed_cols, checks = balance_row_checks()
    # Exact repeats are removed with map-side pre-aggregation before the repeated-key window.
    typed = raw.dropDuplicates(cols).select(*[F.col(c) for c in cols], *[v.alias("_" + k) for k, v in typed_cols.items()],
                                            _first_reason(*checks).alias(REASON))
    per_key = Window.partitionBy("_on_date", "_account_rk")
    # Only rows that pass the row rules compete for a key.
    readable = F.count(F.when(F.col(REASON).isNull(), F.lit(1))).over(per_key)
    keyed = typed.withColumn(
        REASON, F.when(F.col(REASON).isNull() & (readable > 1), F.lit("duplicate_key")).otherwise(F.col(REASON)))
    rows, quarantine = _split(keyed, cols, [F.col("_" + k).alias(k) for k in typed_cols])
    return Conformed(rows, quarantine, raw=raw)


def rate_row_checks() -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    start, start_checks = _date_check("data_actual_date", "ymd")
    end = parse_date(F.col("data_actual_end_date"), "ymd")
    rate, rate_ok = parse_decimal("reduced_cource", 18, 8)
    cur, cur_ok = _as_long("currency_rk")
    typed = {"start": start, "end": end, "currency_rk": cur, "rate": rate}
    return typed, [*start_checks, (F.col("currency_rk").isNull(), "not_null:currency_rk"),
                   (~cur_ok, "bad_number:currency_rk"), (~rate_ok, "bad_number:reduced_cource")]


def rate_rows(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Typed rate rows with their quarantine reason and ``_sent``, their order in the delivery.

    A ``line_no`` column gives the order; files without one are read with their
    rows' places in ``file_order``.
    """
    cols = _raw_text(raw, "md_exchange_rate_d")
    typed_cols, checks = rate_row_checks()
    line_no, line_ok = _as_long("line_no") if "line_no" in raw.columns else (F.lit(None).cast("bigint"), F.lit(True))
    place = [F.col(FILE_ORDER)] if FILE_ORDER in raw.columns else []
    typed = raw.select(
        *[F.col(c) for c in cols], *[v.alias("_" + k) for k, v in typed_cols.items()], line_no.alias("_line_no"),
        F.struct(line_no.isNull().alias("unnumbered"), line_no.alias("line_no"), *place).alias("_sent"),
        _first_reason(*checks, (~line_ok, "bad_number:line_no")).alias(REASON))
    return typed, cols


def conform_rates(raw: DataFrame) -> Conformed:
    """Exchange rates: exact rates at scale 8; of a repeated (start date, currency) the lowest line_no is kept."""
    typed, cols = rate_rows(raw)
    first_sent = Window.partitionBy("_start", "_currency_rk").orderBy("_sent")
    valid = typed.where(F.col(REASON).isNull()).withColumn("_n", F.row_number().over(first_sent))
    out = [F.col("_start").alias("data_actual_date"), F.col("_end").alias("data_actual_end_date"),
           F.col("_currency_rk").alias("currency_rk"), F.col("_rate").alias("reduced_cource"),
           F.col("code_iso_num").cast("string").alias("code_iso_num")]
    rows = valid.where(F.col("_n") == 1).select(*out)
    dropped = valid.where(F.col("_n") > 1).select(*out, F.col("_line_no").alias("line_no"))
    quarantine = typed.where(F.col(REASON).isNotNull()).select(*[F.col(c) for c in cols], F.col(REASON))
    return Conformed(rows, quarantine, dropped=dropped, raw=raw)


def currency_row_checks() -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    start, start_checks = _date_check("data_actual_date", "ymd")
    cur, cur_ok = _as_long("currency_rk")
    typed = {"currency_rk": cur, "data_actual_date": start,
             "data_actual_end_date": parse_date(F.col("data_actual_end_date"), "ymd"),
             "currency_code": clean_currency_code(F.col("currency_code").cast("string")),
             "code_iso_char": clean_iso_code(F.col("code_iso_char").cast("string"))}
    return typed, [*start_checks, (F.col("currency_rk").isNull(), "not_null:currency_rk"),
                   (~cur_ok, "bad_number:currency_rk")]


def conform_currencies(raw: DataFrame) -> Conformed:
    """Currencies: typed dates and the loader's cleaning of the numeric and letter codes."""
    cols = _raw_text(raw, "md_currency_d")
    typed_cols, checks = currency_row_checks()
    typed = raw.select(*[F.col(c) for c in cols], *[v.alias("_" + k) for k, v in typed_cols.items()],
                       _first_reason(*checks).alias(REASON))
    rows, quarantine = _split(typed, cols, [F.col("_" + k).alias(k) for k in typed_cols])
    return Conformed(rows, quarantine, raw=raw)


def ledger_row_checks() -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    start, start_checks = _date_check("start_date", "ymd")
    ledger_account, la_ok = _as_int("ledger_account")
    typed = {"ledger_account": ledger_account, "start_date": start, "end_date": parse_date(F.col("end_date"), "ymd")}
    return typed, [*start_checks, (F.col("ledger_account").isNull(), "not_null:ledger_account"),
                   (~la_ok, "bad_number:ledger_account")]


def conform_ledger(raw: DataFrame) -> Conformed:
    """Ledger accounts: 28 columns by name, text as sent, typed dates; columns that the feed omits are NULL."""
    cols = _raw_text(raw, "md_ledger_account_s")
    typed_cols, checks = ledger_row_checks()
    checks = checks + [(~_as_int(f.name)[1], f"bad_number:{f.name}") for f in LEDGER.fields
                       if f.dataType == IntegerType() and f.name in cols and f.name not in typed_cols]
    typed = raw.select(*[F.col(c) for c in cols], *[v.alias("_" + k) for k, v in typed_cols.items()],
                       _first_reason(*checks).alias(REASON))
    out = []
    for f in LEDGER.fields:
        value = F.col("_" + f.name) if f.name in typed_cols else (
            try_cast(F.col(f.name), f.dataType.simpleString()) if f.name in cols else F.lit(None).cast(f.dataType))
        out.append(value.alias(f.name))
    rows, quarantine = _split(typed, cols, out)
    return Conformed(rows, quarantine, raw=raw)


ROW_CHECKS = {
    "ft_posting_f": posting_row_checks,
    "md_account_d": account_row_checks,
    "ft_balance_f": balance_row_checks,
    "md_exchange_rate_d": rate_row_checks,
    "md_currency_d": currency_row_checks,
    "md_ledger_account_s": ledger_row_checks,
}

CONFORMERS = {
    "ft_posting_f": conform_postings,
    "md_account_d": conform_accounts,
    "ft_balance_f": conform_balances,
    "md_exchange_rate_d": conform_rates,
    "md_currency_d": conform_currencies,
    "md_ledger_account_s": conform_ledger,
}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the conformed feeds, over views named like
# the feeds.  Tests compare the Spark operators with it.  Each fragment is one
# common table expression; query SQL elsewhere composes them.

def _sql_trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _sql_null_token(c: str) -> str:
    return f"lower({_sql_trim(c)}) IN ('', 'na', 'n/a', 'null', 'nan', 'none')"


def _sql_number(c: str, p: int, s: int) -> str:
    t = _sql_trim(c)
    return (f"CASE WHEN {c} IS NULL OR {_sql_null_token(c)} THEN NULL "
            f"WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END")


def _sql_number_ok(c: str, p: int, s: int) -> str:
    return f"({c} IS NULL OR {_sql_null_token(c)} OR {_sql_number(c, p, s)} IS NOT NULL)"


def sql_date(c: str, layout: str) -> str:
    if layout == "ymd":
        shape, sep, y, m, d = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "-", 1, 2, 3
    elif layout == "dmy":
        shape, sep, y, m, d = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "-", 3, 2, 1
    else:
        shape, sep, y, m, d = "[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}", ".", 3, 2, 1
    iso = (f"split_part({c}, '{sep}', {y}) || '-' || lpad(split_part({c}, '{sep}', {m}), 2, '0') || '-' || "
           f"lpad(split_part({c}, '{sep}', {d}), 2, '0')")
    return f"CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_CAST({iso} AS DATE) END"


CONFORMED_POSTINGS_CTE = f"""
c_postings AS (
  SELECT oper_date_t AS oper_date, credit_account_rk, debet_account_rk,
         credit_amount_t AS credit_amount, debet_amount_t AS debet_amount, load_ts
  FROM (SELECT credit_account_rk, debet_account_rk, CAST(load_ts AS TIMESTAMPTZ) AS load_ts,
               {sql_date('oper_date', 'dmy')} AS oper_date_t,
               {_sql_number('credit_amount', 19, 4)} AS credit_amount_t,
               {_sql_number('debet_amount', 19, 4)} AS debet_amount_t,
               {_sql_number_ok('credit_amount', 19, 4)} AND {_sql_number_ok('debet_amount', 19, 4)} AS amounts_ok
        FROM ft_posting_f)
  WHERE oper_date_t IS NOT NULL AND amounts_ok
)"""

CONFORMED_ACCOUNTS_CTE = f"""
acc_typed AS (
  SELECT {sql_date('data_actual_date', 'ymd')} AS data_actual_date,
         {sql_date('data_actual_end_date', 'ymd')} AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM (SELECT DISTINCT * FROM md_account_d)
  WHERE account_rk IS NOT NULL AND account_number IS NOT NULL AND char_type IS NOT NULL
    AND currency_rk IS NOT NULL AND currency_code IS NOT NULL
    AND length(account_number) <= 20 AND length(char_type) = 1 AND length(currency_code) <= 3
),
acc_valid AS (
  SELECT * FROM acc_typed
  WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL
    AND data_actual_end_date >= data_actual_date
),
acc_overlapping AS (
  SELECT DISTINCT a.account_rk FROM acc_valid a JOIN acc_valid b
    ON a.account_rk = b.account_rk
   AND (a.data_actual_date, a.data_actual_end_date) <> (b.data_actual_date, b.data_actual_end_date)
   AND a.data_actual_date <= b.data_actual_end_date AND b.data_actual_date <= a.data_actual_end_date
  UNION
  SELECT account_rk FROM acc_valid GROUP BY account_rk, data_actual_date HAVING count(*) > 1
),
c_accounts AS (
  SELECT * FROM acc_valid WHERE account_rk NOT IN (SELECT account_rk FROM acc_overlapping)
)"""

CONFORMED_BALANCES_CTE = f"""
bal_typed AS (
  SELECT {sql_date('on_date', 'dmy_dot')} AS on_date, account_rk, currency_rk,
         {_sql_number('balance_out', 19, 4)} AS balance_out,
         {_sql_number_ok('balance_out', 19, 4)} AS ok
  FROM (SELECT DISTINCT * FROM ft_balance_f)
),
c_balances AS (
  SELECT on_date, account_rk, currency_rk, balance_out FROM (
    SELECT *, count(*) OVER (PARTITION BY on_date, account_rk) AS n
    FROM bal_typed WHERE on_date IS NOT NULL AND account_rk IS NOT NULL AND ok)
  WHERE n = 1
)"""

CONFORMED_RATES_CTE = f"""
rate_typed AS (
  SELECT {sql_date('data_actual_date', 'ymd')} AS data_actual_date,
         {sql_date('data_actual_end_date', 'ymd')} AS data_actual_end_date,
         currency_rk, {_sql_number('reduced_cource', 18, 8)} AS reduced_cource,
         CAST(code_iso_num AS VARCHAR) AS code_iso_num, line_no,
         {_sql_number_ok('reduced_cource', 18, 8)} AS ok
  FROM md_exchange_rate_d
),
rate_valid AS (
  SELECT * FROM rate_typed WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL AND ok
),
c_rates AS (
  SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM (
    SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY line_no) AS n
    FROM rate_valid) WHERE n = 1
)"""

CONFORMED_CURRENCIES_CTE = f"""
c_currencies AS (
  SELECT currency_rk, data_actual_date, data_actual_end_date,
         CASE WHEN cc IN ('nan', '') THEN NULL ELSE cc END AS currency_code,
         CASE WHEN ic IN ('nan', '') THEN NULL ELSE ic END AS code_iso_char
  FROM (SELECT currency_rk, {sql_date('data_actual_date', 'ymd')} AS data_actual_date,
               {sql_date('data_actual_end_date', 'ymd')} AS data_actual_end_date,
               substring(replace(CAST(currency_code AS VARCHAR), '.0', ''), 1, 3) AS cc,
               substring(replace(CAST(code_iso_char AS VARCHAR), chr(152), ''), 1, 3) AS ic
        FROM md_currency_d)
  WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
)"""

CONFORMED_LEDGER_CTE = f"""
c_ledger AS (
  SELECT chapter, chapter_name, CAST(section_number AS INTEGER) AS section_number, section_name,
         subsection_name, CAST(ledger1_account AS INTEGER) AS ledger1_account, ledger1_account_name,
         CAST(ledger_account AS INTEGER) AS ledger_account, ledger_account_name, characteristic,
         {sql_date('start_date', 'ymd')} AS start_date, {sql_date('end_date', 'ymd')} AS end_date
  FROM md_ledger_account_s
  WHERE {sql_date('start_date', 'ymd')} IS NOT NULL AND ledger_account IS NOT NULL
)"""

CONFORM_POSTINGS_SQL = f"WITH {CONFORMED_POSTINGS_CTE}\nSELECT * FROM c_postings"
CONFORM_ACCOUNTS_SQL = f"WITH {CONFORMED_ACCOUNTS_CTE}\nSELECT * FROM c_accounts"
CONFORM_BALANCES_SQL = f"WITH {CONFORMED_BALANCES_CTE}\nSELECT * FROM c_balances"
CONFORM_RATES_SQL = f"WITH {CONFORMED_RATES_CTE}\nSELECT * FROM c_rates"
CONFORM_CURRENCIES_SQL = f"WITH {CONFORMED_CURRENCIES_CTE}\nSELECT * FROM c_currencies"
CONFORM_LEDGER_SQL = f"WITH {CONFORMED_LEDGER_CTE}\nSELECT * FROM c_ledger"

# All six conformed feeds, for composing query SQL.
CONFORMED_FEEDS_CTES = ",".join([CONFORMED_POSTINGS_CTE, CONFORMED_ACCOUNTS_CTE, CONFORMED_BALANCES_CTE,
                                 CONFORMED_RATES_CTE, CONFORMED_CURRENCIES_CTE, CONFORMED_LEDGER_CTE])
