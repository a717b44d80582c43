"""Form 101 trial balance and its summaries.

Per period, the balance mart is read on two days and the turnover mart over
the period; each is reduced to one row per account *before* it meets the
account snapshot, so an account's balance is counted once however many
turnover days it has (the original report's fan-out, each balance counted once per
turnover day, is available as an option).
The ledger dimension is tiny and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.ledger import MONEY, is_local_currency, ledger_prefix, reporting_period
from balancebook.operators.balances import MARTS_CTES
from balancebook.operators.inputs import bounded_broadcast
from balancebook.operators.temporal import valid_on
from balancebook.schemas import REPORT_KEY, REPORT_MEASURES



CARRYOVER = ["closing_before", "moved_in", "moved_out", "dropped", "opening"]


def _zero():
    return F.lit(0).cast(MONEY)


def _periods(report_dates) -> list[tuple]:
    """Report dates (or already derived periods) as (from_date, to_date, before) triples."""
    dates = [report_dates] if not isinstance(report_dates, list) else report_dates
    return [r if isinstance(r, tuple) else reporting_period(r) for r in dates]


def _period_array(periods):
    """The report periods as an array literal of (from_date, to_date, before) structs."""
    return F.array(*[F.struct(F.lit(f).alias("from_date"), F.lit(t).alias("to_date"), F.lit(b).alias("before"))
                     for f, t, b in periods])


def choose_ledger_versions(ledger: DataFrame, report_dates) -> DataFrame:
    """Per period and ledger account, one version: the latest starting on or before the
    period's last day, else the earliest.  Adds ``from_date`` and ``to_date``."""
    per = ledger.select("*", F.explode(_period_array(_periods(report_dates))).alias("_p")) \
        .select("*", F.col("_p.from_date").alias("from_date"), F.col("_p.to_date").alias("to_date")).drop("_p")
    started = F.col("start_date") <= F.col("to_date")
    pick = Window.partitionBy("ledger_account", "to_date").orderBy(
        F.when(started, F.col("start_date")).desc_nulls_last(), F.col("start_date").asc())
    return per.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") == 1).drop("_n")


def period_accounts(accounts: DataFrame, report_dates, mode: str = "period_end") -> DataFrame:
    """Accounts each period's report covers, with the attributes of the version that counts.

    ``period_end``: versions valid on the period's last day.  ``any_day``:
    accounts with a version valid on any day of the period, using the latest
    such version.
    """
    per = accounts.select("*", F.explode(_period_array(_periods(report_dates))).alias("_p")).select(
        "*", F.col("_p.from_date").alias("from_date"), F.col("_p.to_date").alias("to_date"),
        F.col("_p.before").alias("before")).drop("_p")
    if mode == "period_end":
        chosen = per.where(valid_on("to_date"))
    elif mode == "any_day":
        overlapping = per.where((F.col("data_actual_date") <= F.col("to_date"))
                                & (F.col("data_actual_end_date") >= F.col("from_date")))
        latest = Window.partitionBy("account_rk", "to_date").orderBy(F.col("data_actual_date").desc())
        chosen = overlapping.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
    else:
        raise ValueError(f"mode must be 'period_end' or 'any_day', not {mode!r}")
    return chosen.select("from_date", "to_date", "before", "account_rk",
                         ledger_prefix("account_number").alias("ledger_account"), "char_type", "currency_code")


def account_period_measures(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
                            report_dates, weight_by_turnover_days: bool = False,
                            accounts_mode: str = "period_end") -> DataFrame:
    """Per period and covered account: ledger attributes and the four rouble measures.

    All periods are computed in one pass: the balance mart is read on the
    periods' boundary days only and folded into one small day->balance map
    per account; turnover rows are summed per account and period.
    """
    periods = _periods(report_dates)
    acc = period_accounts(accounts, periods, accounts_mode)
    led = bounded_broadcast(choose_ledger_versions(ledger, periods).select(
        F.col("ledger_account").cast("string").alias("_ledger_key"), F.col("to_date").alias("_ledger_to"),
        "chapter", "section_number", "ledger1_account"))
    acc = acc.join(led, (F.col("ledger_account") == F.col("_ledger_key")) & (F.col("to_date") == F.col("_ledger_to")),
                   "inner").drop("_ledger_key", "_ledger_to")
    boundary = sorted({d for _, t, b in periods for d in (t, b)})
    ends = (balances.where(F.col("on_date").isin(*[F.lit(d) for d in boundary]))
            .groupBy("account_rk")
            .agg(F.map_from_entries(F.collect_list(F.struct("on_date", "balance_out_rub"))).alias("_ends"))
            .withColumnRenamed("account_rk", "_e_rk"))
    lo = min(f for f, _, _ in periods)
    hi = max(t for _, t, _ in periods)
    in_periods = F.filter(_period_array(periods),
                          lambda p: (F.col("on_date") >= p["from_date"]) & (F.col("on_date") <= p["to_date"]))
    turns = (turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
             .select("account_rk", "debet_amount_rub", "credit_amount_rub", F.explode(in_periods).alias("_p"))
             .groupBy(F.col("account_rk").alias("_t_rk"), F.col("_p.to_date").alias("_t_to"))
             .agg(F.sum("debet_amount_rub").alias("turn_deb"), F.sum("credit_amount_rub").alias("turn_cre"),
                  F.count(F.lit(1)).alias("turnover_days")))
    per = (acc.join(ends, F.col("account_rk") == F.col("_e_rk"), "left")
           .join(turns, (F.col("account_rk") == F.col("_t_rk")) & (F.col("to_date") == F.col("_t_to")), "left"))
    # The weight is narrowed to decimal(10,0) so money x weight keeps all 8 decimals.
    weight = (F.greatest(F.coalesce(F.col("turnover_days"), F.lit(0)), F.lit(1)) if weight_by_turnover_days
              else F.lit(1)).cast("decimal(10,0)")
    return per.select(
        "from_date", "to_date", "chapter", "ledger_account", F.col("char_type").alias("characteristic"),
        "account_rk", "currency_code", "section_number", "ledger1_account",
        (F.coalesce(F.element_at("_ends", F.col("before")), _zero()) * weight).alias("balance_in"),
        F.coalesce(F.col("turn_deb"), _zero()).alias("turn_deb"),
        F.coalesce(F.col("turn_cre"), _zero()).alias("turn_cre"),
        (F.coalesce(F.element_at("_ends", F.col("to_date")), _zero()) * weight).alias("balance_out"),
    )


def split_by_currency(per_account: DataFrame, keys) -> DataFrame:
    """Sum each measure over rouble accounts, foreign accounts and all, empty sums as 0."""
    local = is_local_currency("currency_code")
    aggs = []
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        aggs += [
            F.coalesce(F.sum(F.when(local, F.col(m))), _zero()).cast(MONEY).alias(f"{m}_rub"),
            F.coalesce(F.sum(F.when(~local, F.col(m))), _zero()).cast(MONEY).alias(f"{m}_val"),
            F.coalesce(F.sum(F.col(m)), _zero()).cast(MONEY).alias(f"{m}_total"),
        ]
    return per_account.groupBy(*keys).agg(*aggs)


def trial_balance(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
                  report_date, weight_by_turnover_days: bool = False,
                  accounts_mode: str = "period_end") -> DataFrame:
    """Form 101 for the month before each report date: one row per (period, chapter,
    ledger account, account type).  ``report_date`` may be one date or a list."""
    per = account_period_measures(balances, turnover, accounts, ledger, report_date,
                                  weight_by_turnover_days, accounts_mode)
    return split_by_currency(per, REPORT_KEY).select(*REPORT_KEY, *REPORT_MEASURES)


def report_carryover(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
                     report_dates: list) -> DataFrame:
    """Each month's opening balance per report line against the closing one of the month before.

    ``report_dates`` are consecutive months; the first only serves as the second's month before.
    What moved is told by accounts: ``moved_in`` from another line or from none, ``moved_out`` to
    another line, ``dropped`` to none, so opening = closing_before + moved_in - moved_out - dropped.
    """
    per = account_period_measures(balances, turnover, accounts, ledger, report_dates)
    line = F.struct("chapter", "ledger_account", "characteristic")
    first = min(f for f, _, _ in _periods(report_dates))
    last = max(f for f, _, _ in _periods(report_dates))
    now = per.where(F.col("from_date") > F.lit(first)).select("from_date", "account_rk", line.alias("now"), "balance_in")
    before = per.where(F.col("from_date") < F.lit(last)).select(
        F.add_months("from_date", 1).alias("from_date"), "account_rk", line.alias("before"), "balance_out")
    both = now.join(before, ["from_date", "account_rk"], "full").withColumn("b", F.coalesce("balance_in", "balance_out"))
    stayed = F.col("now").eqNullSafe(F.col("before"))
    gone = F.col("now").isNull()

    def entry(side, **amounts):
        return F.struct(F.col(side).alias("line"), *[
            F.when(amounts.get(name, F.lit(False)), F.col("b")).otherwise(_zero()).alias(name) for name in CARRYOVER])

    entries = both.select("from_date", F.inline(F.array(
        entry("before", closing_before=F.lit(True), moved_out=~stayed & ~gone, dropped=gone),
        entry("now", opening=F.lit(True), moved_in=~stayed)))).where(F.col("line").isNotNull())
    return entries.groupBy("from_date", "line.chapter", "line.ledger_account", "line.characteristic").agg(
        *[F.sum(name).cast(MONEY).alias(name) for name in CARRYOVER])


def report_statistics(report: DataFrame) -> DataFrame:
    """Counts of one period's rows: all, non-zero opening, any turnover, non-zero closing."""
    return report.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("balance_in_total") != 0).alias("with_balance_in"),
        F.count_if((F.col("turn_deb_total") != 0) | (F.col("turn_cre_total") != 0)).alias("with_turnover"),
        F.count_if(F.col("balance_out_total") != 0).alias("with_balance_out"),
    )


def report_preview(report: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by ledger account, type and chapter: keys and the four totals."""
    return (report.orderBy("ledger_account", "characteristic", "chapter").limit(n)
            .select("ledger_account", "chapter", "characteristic", "balance_in_total", "turn_deb_total",
                    "turn_cre_total", "balance_out_total"))


def trial_balance_rollup(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
                         report_date) -> DataFrame:
    """One period's totals rolled up the ledger hierarchy: 3-digit group, section, chapter and all.

    One aggregation with four grouping sets over the per-account measures.
    """
    per = account_period_measures(balances, turnover, accounts, ledger, report_date).select(
        "chapter", F.col("section_number").cast("string").alias("section"),
        F.col("ledger1_account").cast("string").alias("ledger1"),
        "balance_in", "turn_deb", "turn_cre", "balance_out")
    totals = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
    rolled = per.groupingSets(
        [["chapter", "ledger1"], ["chapter", "section"], ["chapter"], []], "chapter", "section", "ledger1",
    ).agg(*[F.sum(F.col(m)).cast(MONEY).alias(f"{m}_total") for m in totals],
          F.grouping_id().alias("_gid"))
    # grouping_id bits (chapter, section, ledger1): 0b010 ledger1 level, 0b001 section, 0b011 chapter, 0b111 all.
    level = (F.when(F.col("_gid") == 2, "ledger1").when(F.col("_gid") == 1, "section")
             .when(F.col("_gid") == 3, "chapter").otherwise("all"))
    code = (F.when(F.col("_gid") == 2, F.col("ledger1")).when(F.col("_gid") == 1, F.col("section"))
            .when(F.col("_gid") == 3, F.col("chapter")))
    return rolled.select(level.alias("level"), F.when(F.col("_gid") != 7, F.col("chapter")).alias("chapter"),
                         code.alias("code"), *[f"{m}_total" for m in totals])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect); composes the mart CTEs.

def periods_cte(report_dates) -> str:
    rows = ", ".join(f"(DATE '{f}', DATE '{t}', DATE '{b}')" for f, t, b in _periods(list(report_dates)))
    return f"\nperiods AS (SELECT * FROM (VALUES {rows}) AS p(from_date, to_date, before))"


def report_cte(weighted: bool = False, accounts_mode: str = "period_end") -> str:
    """Per-account measures ``report_accounts`` and the report ``report`` (needs ``periods`` and the marts)."""
    if accounts_mode == "period_end":
        acc = """
  SELECT p.from_date, p.to_date, p.before, a.account_rk, substring(a.account_number, 1, 5) AS ledger_account,
         a.char_type, a.currency_code
  FROM c_accounts a JOIN periods p ON p.to_date BETWEEN a.data_actual_date AND a.data_actual_end_date"""
    else:
        acc = """
  SELECT from_date, to_date, before, account_rk, ledger_account, char_type, currency_code FROM (
    SELECT p.from_date, p.to_date, p.before, a.account_rk, substring(a.account_number, 1, 5) AS ledger_account,
           a.char_type, a.currency_code,
           row_number() OVER (PARTITION BY a.account_rk, p.to_date ORDER BY a.data_actual_date DESC) AS n
    FROM c_accounts a JOIN periods p
      ON a.data_actual_date <= p.to_date AND a.data_actual_end_date >= p.from_date) WHERE n = 1"""
    weight = ("greatest((SELECT count(*) FROM turnover t WHERE t.account_rk = ap.account_rk "
              "AND t.on_date BETWEEN ap.from_date AND ap.to_date), 1)") if weighted else "1"
    sums = ",\n".join(
        f"CAST(coalesce(sum(CASE WHEN currency_code IN ('810', '643') THEN {m} END), 0) AS DECIMAL(23,8)) AS {m}_rub,\n"
        f"CAST(coalesce(sum(CASE WHEN currency_code IN ('810', '643') THEN NULL ELSE {m} END), 0) "
        f"AS DECIMAL(23,8)) AS {m}_val,\n"
        f"CAST(coalesce(sum({m}), 0) AS DECIMAL(23,8)) AS {m}_total"
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"))
    return f"""
ledger_pick AS (
  SELECT * FROM (
    SELECT l.*, p.to_date AS period_to,
           row_number() OVER (PARTITION BY l.ledger_account, p.to_date
                              ORDER BY CASE WHEN l.start_date <= p.to_date THEN l.start_date END DESC NULLS LAST,
                                       l.start_date) AS n
    FROM c_ledger l CROSS JOIN periods p) WHERE n = 1
),
acc_period AS ({acc}
),
report_accounts AS (
  SELECT ap.from_date, ap.to_date, lp.chapter, ap.ledger_account, ap.char_type AS characteristic, ap.account_rk,
         ap.currency_code, lp.section_number, lp.ledger1_account,
         coalesce((SELECT b.balance_out_rub FROM balances b WHERE b.account_rk = ap.account_rk
                   AND b.on_date = ap.before), 0) * {weight} AS balance_in,
         coalesce((SELECT sum(t.debet_amount_rub) FROM turnover t WHERE t.account_rk = ap.account_rk
                   AND t.on_date BETWEEN ap.from_date AND ap.to_date), 0) AS turn_deb,
         coalesce((SELECT sum(t.credit_amount_rub) FROM turnover t WHERE t.account_rk = ap.account_rk
                   AND t.on_date BETWEEN ap.from_date AND ap.to_date), 0) AS turn_cre,
         coalesce((SELECT b.balance_out_rub FROM balances b WHERE b.account_rk = ap.account_rk
                   AND b.on_date = ap.to_date), 0) * {weight} AS balance_out
  FROM acc_period ap
  JOIN ledger_pick lp ON CAST(lp.ledger_account AS VARCHAR) = ap.ledger_account AND lp.period_to = ap.to_date
),
report AS (
  SELECT from_date, to_date, chapter, ledger_account, characteristic,
{sums}
  FROM report_accounts GROUP BY from_date, to_date, chapter, ledger_account, characteristic
)"""


_REPORT_DATE = ["2018-02-01"]
_ALL_REPORT_DATES = [f"2018-{m:02d}-01" for m in range(2, 8)]


def _report_sql(dates, select: str, weighted: bool = False, mode: str = "period_end") -> str:
    return f"WITH {MARTS_CTES},{periods_cte(dates)},{report_cte(weighted, mode)}\n{select}"


TRIAL_BALANCE_SQL = _report_sql(_REPORT_DATE, "SELECT * FROM report")
TRIAL_BALANCE_TURNOVER_WEIGHTED_SQL = _report_sql(_REPORT_DATE, "SELECT * FROM report", weighted=True)
TRIAL_BALANCE_ANY_DAY_ACCOUNTS_SQL = _report_sql(_REPORT_DATE, "SELECT * FROM report", mode="any_day")
TRIAL_BALANCE_ALL_MONTHS_SQL = _report_sql(_ALL_REPORT_DATES, "SELECT * FROM report")
REPORT_STATISTICS_SQL = _report_sql(_REPORT_DATE, """SELECT count(*) AS total_records,
  count(*) FILTER (WHERE balance_in_total <> 0) AS with_balance_in,
  count(*) FILTER (WHERE turn_deb_total <> 0 OR turn_cre_total <> 0) AS with_turnover,
  count(*) FILTER (WHERE balance_out_total <> 0) AS with_balance_out
FROM report""")
REPORT_PREVIEW_SQL = _report_sql(_REPORT_DATE, """SELECT ledger_account, chapter, characteristic, balance_in_total,
  turn_deb_total, turn_cre_total, balance_out_total
FROM report ORDER BY ledger_account COLLATE "C", characteristic COLLATE "C", chapter COLLATE "C" LIMIT 10""")
TRIAL_BALANCE_ROLLUP_SQL = _report_sql(_REPORT_DATE, """SELECT 'ledger1' AS level, chapter, CAST(ledger1_account AS VARCHAR) AS code,
  CAST(sum(balance_in) AS DECIMAL(23,8)) AS balance_in_total, CAST(sum(turn_deb) AS DECIMAL(23,8)) AS turn_deb_total,
  CAST(sum(turn_cre) AS DECIMAL(23,8)) AS turn_cre_total, CAST(sum(balance_out) AS DECIMAL(23,8)) AS balance_out_total
FROM report_accounts GROUP BY chapter, ledger1_account
UNION ALL
SELECT 'section', chapter, CAST(section_number AS VARCHAR), CAST(sum(balance_in) AS DECIMAL(23,8)),
  CAST(sum(turn_deb) AS DECIMAL(23,8)), CAST(sum(turn_cre) AS DECIMAL(23,8)), CAST(sum(balance_out) AS DECIMAL(23,8))
FROM report_accounts GROUP BY chapter, section_number
UNION ALL
SELECT 'chapter', chapter, chapter, CAST(sum(balance_in) AS DECIMAL(23,8)), CAST(sum(turn_deb) AS DECIMAL(23,8)),
  CAST(sum(turn_cre) AS DECIMAL(23,8)), CAST(sum(balance_out) AS DECIMAL(23,8))
FROM report_accounts GROUP BY chapter
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(balance_in) AS DECIMAL(23,8)), CAST(sum(turn_deb) AS DECIMAL(23,8)),
  CAST(sum(turn_cre) AS DECIMAL(23,8)), CAST(sum(balance_out) AS DECIMAL(23,8))
FROM report_accounts""")


def report_copy_diff(report: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows present in only one of the report table and its copy, counting multiplicity.

    Rows are compared on all columns with amounts by value (0 equals 0E-8);
    each unmatched row is listed with its side, keys and closing total.
    """
    cols = [F.col(f) for f in REPORT_KEY + REPORT_MEASURES]
    r = report.select(*cols)
    c = copy.select(*cols)
    keep = [*REPORT_KEY, "balance_out_total"]
    return (r.exceptAll(c).select(F.lit("report").alias("side"), *keep)
            .unionByName(c.exceptAll(r).select(F.lit("copy").alias("side"), *keep)))

TRIAL_BALANCE_MID_MONTH_SQL = _report_sql(["2018-02-15"], "SELECT * FROM report")
