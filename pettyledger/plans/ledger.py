"""Cash-book jobs over the stored tables ``ledger_entries``, ``account_master`` and
``category_master`` in one folder: loading, storing, snapshots, scoped reports and checks.

Functions taking a ``scope`` report on the selected years, months and accounts (see
``operators.scope.Scope``); the others cover the whole ledger.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.operators import balances as bal
from pettyledger.operators import masters as mst
from pettyledger.operators import summaries as summ
from pettyledger.operators.scope import Scope, scope_entries as _scope_entries
from pettyledger.schemas import LEDGER_COLUMNS
from pettyledger.session import new_output_dir
from pettyledger.sources.book import in_date_order, store_book
from pettyledger.sources.tables import path_exists, read_table, table_exists, table_path, write_new


def ledger(spark: SparkSession, base_dir: str, scope: Scope | None = None) -> DataFrame:
    """The stored ledger; with a ``scope``, a book stored by year is read for the scope's years only."""
    book = read_table(spark, base_dir, "ledger_entries")
    if scope and scope.years and "year" in book.columns:
        book = book.where(F.col("year").isin(list(scope.years)))
    return book.select(*LEDGER_COLUMNS)


def dated_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ledger with the time at which each voucher was keyed, as a stored book holds it."""
    return read_table(spark, base_dir, "ledger_entries").select(*LEDGER_COLUMNS, "recorded_at")


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored account master, or the ledger's accounts when none is stored."""
    if table_exists(spark, base_dir, "account_master"):
        return mst.distinct_values(read_table(spark, base_dir, "account_master"), "account")
    return mst.derived_accounts(ledger(spark, base_dir))


def categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored category master, or the ledger's categories plus the defaults."""
    if table_exists(spark, base_dir, "category_master"):
        return mst.distinct_values(read_table(spark, base_dir, "category_master"), "category")
    return mst.derived_categories(ledger(spark, base_dir))


@dataclass(frozen=True)
class Book:
    """A loaded cash book; all three tables are read lazily."""
    ledger: DataFrame
    accounts: DataFrame
    categories: DataFrame


def open_book(spark: SparkSession, base_dir: str) -> Book:
    """The cash book of a folder; a missing or mistyped column of any stored table fails the job.

    The ledger has each voucher's chronological ``position``.
    """
    return Book(summ.chronological(ledger(spark, base_dir)), accounts(spark, base_dir), categories(spark, base_dir))


def load_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_book(spark, base_dir).ledger


def write_book(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the cash book under ``out_dir`` (see ``sources.book``). Returns the stored ledger with ``year``.

    The target must be new and must not be (or lie inside) the input folder.
    """
    src = os.path.abspath(base_dir)
    dst = os.path.abspath(out_dir)
    if dst == src or dst.startswith(src + os.sep) or src.startswith(dst + os.sep):
        raise ValueError(f"refusing to write {out_dir} over its input {base_dir}")
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    masters = accounts(spark, base_dir), categories(spark, base_dir)
    stored = store_book(spark, out_dir, in_date_order(dated_ledger(spark, base_dir)), lambda _: masters)
    return stored.select(*LEDGER_COLUMNS, "year")


def write_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_book(spark, base_dir, new_output_dir(spark, "write_ledger"))


SNAPSHOT_TABLES = ["ledger_entries", "account_master", "category_master"]


def snapshot_label(at: dt.datetime) -> str:
    return at.strftime("%d-%m-%Y_%H-%M-%S")


def snapshot(spark: SparkSession, base_dir: str, backup_root: str, at: dt.datetime | None = None) -> DataFrame:
    """Copy the three tables under ``backup_root/<dd-mm-YYYY_HH-MM-SS>``.

    Every source must exist and the labelled target must not; both are checked before anything
    is written. Returns one row per copied table with the copy's row count.
    """
    label = snapshot_label(at or dt.datetime.now(dt.timezone.utc))
    target = os.path.join(backup_root, label)
    missing = [t for t in SNAPSHOT_TABLES if not table_exists(spark, base_dir, t)]
    if missing:
        raise FileNotFoundError(f"missing source tables: {', '.join(missing)}")
    if path_exists(spark, target):
        raise FileExistsError(target)
    counts = []
    for name in SNAPSHOT_TABLES:
        dest = table_path(target, name)
        write_new(read_table(spark, base_dir, name), dest)
        counts.append((name, spark.read.parquet(dest).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def snapshot_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot(spark, base_dir, new_output_dir(spark, "snapshots"))


def scope_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.scope_options(ledger(spark, base_dir))


def master_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.master_lists(accounts(spark, base_dir), categories(spark, base_dir))


def monthly_account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return bal.monthly_account_balances(ledger(spark, base_dir))


def category_month_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.category_month_spend(ledger(spark, base_dir))


def overdrawn_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return bal.overdrawn_accounts(ledger(spark, base_dir))


def unregistered_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.unregistered_names(ledger(spark, base_dir), accounts(spark, base_dir),
                                   categories(spark, base_dir))


def backdated_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vouchers keyed more than 30 days after their date, per account and keying month."""
    return summ.backdated_vouchers(read_table(spark, base_dir, "ledger_entries"))


def repeated_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.repeated_vouchers(ledger(spark, base_dir))


def consolidate_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    from pettyledger.operators.imports import consolidate_entries as consolidate
    return consolidate(ledger(spark, base_dir))


# Scoped reports -------------------------------------------------------------------------------

def scope_entries(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return _scope_entries(ledger(spark, base_dir, scope), scope)


def account_statement(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.account_statement(ledger(spark, base_dir, scope), scope)


def account_balances(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return bal.account_balances(ledger(spark, base_dir), accounts(spark, base_dir), scope)


def scope_balances(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return bal.scope_balances(ledger(spark, base_dir), scope)


def opening_entries(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return bal.opening_entries(ledger(spark, base_dir), accounts(spark, base_dir), scope)


def account_roster(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return bal.account_roster(ledger(spark, base_dir), accounts(spark, base_dir), scope)


def category_summary(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.category_summary(ledger(spark, base_dir, scope), scope)


def category_totals(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.category_totals(category_summary(spark, base_dir, scope))


def categories_by_spend(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.categories_by_spend(category_summary(spark, base_dir, scope))


def daily_spend(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.daily_spend(ledger(spark, base_dir, scope), scope)


def account_flows(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.account_flows(ledger(spark, base_dir, scope), scope)


def formatted_balances(spark: SparkSession, base_dir: str, scope: Scope) -> DataFrame:
    return summ.formatted_balances(account_balances(spark, base_dir, scope))


def export_category_summary(spark: SparkSession, base_dir: str, scope: Scope, out_path: str) -> DataFrame:
    """Write the ranked category summary as one CSV file with a header row, in rank order.

    The summary has one row per category, so gathering it into a single file is bounded by the
    number of categories, not by the ledger. Returns the ranked rows, stored beside the file.
    """
    from pettyledger.sources.sinks import export_report
    ranked = categories_by_spend(spark, base_dir, scope)
    stored_path = out_path + ".ranked"
    write_new(ranked, stored_path)
    stored = spark.read.parquet(stored_path)
    export_report(stored, out_path, "csv", order_by=["rank"], single_file=True,
                  columns=["category", "received", "spent"])
    return stored


def overview(spark: SparkSession, base_dir: str, scope: Scope, out_dir: str) -> DataFrame:
    """The dashboard job: per-account balances plus an overall row (account null), stored with
    the scoped statement, category summary, daily spend and account flows.

    The overall row has its own anchor date and is not the sum of the account rows. An empty
    ledger gives only the overall row.
    """
    book = ledger(spark, base_dir)
    masters = accounts(spark, base_dir)
    categories(spark, base_dir)  # a mistyped category master fails the job, as the other tables do
    per_account = bal.account_balances(book, masters, scope)
    if book.isEmpty():
        per_account = per_account.limit(0)
    overall = bal.scope_balances(book, scope).select(F.lit(None).cast("string").alias("account"), "*")
    balances = per_account.unionByName(overall)
    path = os.path.join(out_dir, "balances")
    write_new(balances, path)
    write_new(summ.account_statement(book, scope), os.path.join(out_dir, "statement"))
    write_new(summ.category_summary(book, scope), os.path.join(out_dir, "category_summary"))
    write_new(summ.daily_spend(book, scope), os.path.join(out_dir, "daily_spend"))
    write_new(summ.account_flows(book, scope), os.path.join(out_dir, "account_flows"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Plain-SQL statements of the whole-ledger results (DuckDB dialect, tables registered as views).

CHRONOLOGICAL_LEDGER_SQL = """
SELECT entry_id, entry_date, account, received, category, description, spent,
       CAST(row_number() OVER (ORDER BY entry_date ASC NULLS LAST, entry_id) AS BIGINT) AS position
FROM ledger_entries
"""

CONSOLIDATED_ENTRIES_SQL = """
SELECT min(entry_id) AS entry_id, entry_date, account, category, coalesce(description, '') AS description,
       CAST(sum(coalesce(received, 0)) AS DECIMAL(22,2)) AS received,
       CAST(sum(coalesce(spent, 0)) AS DECIMAL(22,2)) AS spent
FROM ledger_entries
GROUP BY entry_date, account, category, coalesce(description, '')
"""

MONTHLY_ACCOUNT_BALANCES_SQL = """
WITH rows AS (
  SELECT account, date_trunc('month', entry_date) AS m, coalesce(received, 0) AS r, coalesce(spent, 0) AS s
  FROM ledger_entries WHERE entry_date IS NOT NULL AND account IS NOT NULL
), monthly AS (SELECT account, m, sum(r) AS r, sum(s) AS s FROM rows GROUP BY account, m),
bounds AS (SELECT account, min(m) AS first_m FROM monthly GROUP BY account),
last AS (SELECT date_trunc('month', max(entry_date)) AS last_m FROM ledger_entries WHERE entry_date IS NOT NULL),
grid AS (
  SELECT b.account, CAST(g.m AS DATE) AS m
  FROM bounds b, last, LATERAL (SELECT unnest(generate_series(b.first_m, last.last_m, INTERVAL 1 MONTH)) AS m) g
), full_rows AS (
  SELECT g.account, g.m, coalesce(x.r, 0) AS r, coalesce(x.s, 0) AS s
  FROM grid g LEFT JOIN monthly x ON x.account = g.account AND x.m = g.m
), rolled AS (
  SELECT *, sum(r - s) OVER (PARTITION BY account ORDER BY m ROWS UNBOUNDED PRECEDING) AS c FROM full_rows
)
SELECT account, strftime(m, '%Y-%m') AS month, CAST(c - (r - s) AS DECIMAL(22,2)) AS opening,
       CAST(r AS DECIMAL(22,2)) AS received, CAST(s AS DECIMAL(22,2)) AS spent, CAST(c AS DECIMAL(22,2)) AS closing
FROM rolled
"""

CATEGORY_MONTH_SPEND_SQL = """
SELECT category, strftime(entry_date, '%Y-%m') AS month,
       CAST(sum(coalesce(spent, 0)) AS DECIMAL(22,2)) AS spent, CAST(count(*) AS BIGINT) AS entries
FROM ledger_entries WHERE entry_date IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""

OVERDRAWN_ACCOUNTS_SQL = """
WITH daily AS (
  SELECT account, entry_date, sum(coalesce(received, 0) - coalesce(spent, 0)) AS net
  FROM ledger_entries WHERE entry_date IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2
), bal AS (
  SELECT *, sum(net) OVER (PARTITION BY account ORDER BY entry_date ROWS UNBOUNDED PRECEDING) AS b FROM daily
)
SELECT account, min(entry_date) FILTER (WHERE b < 0) AS first_overdrawn_date,
       CAST(min(b) AS DECIMAL(22,2)) AS lowest_balance, CAST(arg_max(b, entry_date) AS DECIMAL(22,2)) AS closing
FROM bal GROUP BY account HAVING count(*) FILTER (WHERE b < 0) > 0
"""

UNREGISTERED_NAMES_SQL = """
SELECT 'account' AS dimension, account AS value, CAST(count(*) AS BIGINT) AS entries
FROM ledger_entries WHERE account IS NOT NULL AND account NOT IN (SELECT account FROM account_master WHERE account IS NOT NULL)
GROUP BY account
UNION ALL
SELECT 'category', category, CAST(count(*) AS BIGINT)
FROM ledger_entries WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM category_master WHERE category IS NOT NULL)
GROUP BY category
"""

REPEATED_VOUCHERS_SQL = """
SELECT min(entry_id) AS first_entry_id, list_sort(list(entry_id)) AS entry_ids, CAST(count(*) AS BIGINT) AS copies,
       entry_date, account, category, description, received, spent
FROM ledger_entries
GROUP BY entry_date, account, category, description, received, spent
HAVING count(*) >= 2
"""

SCOPE_OPTIONS_SQL = """
WITH d AS (SELECT entry_date FROM ledger_entries WHERE entry_date IS NOT NULL),
y AS (SELECT DISTINCT year(entry_date) AS y FROM d),
m AS (SELECT strftime(entry_date, '%B') AS name, min(entry_date) AS first FROM d GROUP BY 1)
SELECT 'year' AS dimension, CAST(y AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY y) AS INTEGER) AS position FROM y
UNION ALL
SELECT 'month', name, CAST(row_number() OVER (ORDER BY first) AS INTEGER) FROM m
"""

MASTER_LISTS_SQL = """
WITH v AS (
  SELECT DISTINCT 'account' AS dimension, account AS value FROM account_master WHERE account IS NOT NULL
  UNION
  SELECT DISTINCT 'category', category FROM category_master WHERE category IS NOT NULL
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM v
"""

BACKDATED_VOUCHERS_SQL = """
WITH l AS (
  SELECT account, strftime(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS keyed_month,
         date_diff('day', entry_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS lag_days,
         coalesce(received, 0) AS r, coalesce(spent, 0) AS s
  FROM ledger_entries WHERE entry_date IS NOT NULL AND account IS NOT NULL
)
SELECT account, keyed_month, CAST(count(*) AS BIGINT) AS entries, CAST(sum(r) AS DECIMAL(22,2)) AS received,
       CAST(sum(s) AS DECIMAL(22,2)) AS spent, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l WHERE lag_days > 30 GROUP BY 1, 2
"""

STORED_LEDGER_SQL = """
SELECT entry_id, entry_date, account, received, category, description, spent,
       CAST(year(entry_date) AS INTEGER) AS year
FROM ledger_entries
"""

SNAPSHOT_COUNTS_SQL = """
SELECT 'ledger_entries' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ledger_entries
UNION ALL SELECT 'account_master', CAST(count(*) AS BIGINT) FROM account_master
UNION ALL SELECT 'category_master', CAST(count(*) AS BIGINT) FROM category_master
"""

RUNNING_TOTALS_SQL = """
SELECT account, CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(coalesce(received, 0)) AS DECIMAL(22,2)) AS received,
       CAST(sum(coalesce(spent, 0)) AS DECIMAL(22,2)) AS spent,
       CAST(sum(coalesce(received, 0)) - sum(coalesce(spent, 0)) AS DECIMAL(22,2)) AS balance,
       max(entry_date) AS last_entry_date
FROM ledger_entries WHERE account IS NOT NULL GROUP BY account
"""
