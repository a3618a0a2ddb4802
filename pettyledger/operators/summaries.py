"""Scoped summaries and ledger checks: categories, days, accounts, options, masters, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pettyledger.functions.amounts import format_money
from pettyledger.functions.dates import month_name
from pettyledger.operators.ranking import global_rank
from pettyledger.operators.scope import Scope, scope_test
from pettyledger.schemas import LEDGER_COLUMNS, MONEY, MONEY_SUM


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)).cast(MONEY_SUM)


def account_statement(ledger: DataFrame, scope: Scope) -> DataFrame:
    """In-scope vouchers, null amounts as 0, with a gap-free position by date then id."""
    rows = ledger.where(scope_test(scope)).select(
        "entry_id", "entry_date", "account",
        F.coalesce("received", F.lit(0)).cast(MONEY).alias("received"),
        "category", "description",
        F.coalesce("spent", F.lit(0)).cast(MONEY).alias("spent"))
    return global_rank(rows, [F.asc_nulls_last("entry_date"), F.asc("entry_id")])


def chronological(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its 1-based position by date (nulls last), then id."""
    return global_rank(ledger.select(*LEDGER_COLUMNS),
                       [F.asc_nulls_last("entry_date"), F.asc("entry_id")])


def category_summary(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Received and spent per exact, non-null category over in-scope rows."""
    return (ledger.where(scope_test(scope) & F.col("category").isNotNull())
            .groupBy("category").agg(_sum0("received").alias("received"), _sum0("spent").alias("spent")))


def category_totals(summary: DataFrame) -> DataFrame:
    """Grand inflow and outflow of a category summary; no row when the summary is empty."""
    return (summary.agg(F.sum("received").cast(MONEY_SUM).alias("inflow"),
                        F.sum("spent").cast(MONEY_SUM).alias("outflow"),
                        F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def categories_by_spend(summary: DataFrame) -> DataFrame:
    """Categories ranked by spend, largest first, ties by category in code-point order."""
    ranked = global_rank(summary, [F.desc("spent"), F.asc("category")], rank_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def daily_spend(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Spend per day with in-scope rows; days without rows are absent."""
    return (ledger.where(scope_test(scope) & F.col("entry_date").isNotNull())
            .groupBy("entry_date").agg(_sum0("spent").alias("spent")))


def account_flows(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Receipts and negated spend per non-null account over in-scope rows."""
    return (ledger.where(scope_test(scope) & F.col("account").isNotNull())
            .groupBy("account")
            .agg(_sum0("received").alias("inflow"), (-_sum0("spent")).cast(MONEY_SUM).alias("outflow")))


def scope_options(ledger: DataFrame) -> DataFrame:
    """Years (ascending) and month names (in first-seen order) present in the ledger.

    There are at most twelve month names and one row per calendar year, so ordering them
    with an unpartitioned window is bounded by the calendar, not by the data.
    """
    dated = ledger.where(F.col("entry_date").isNotNull())
    years = dated.select(F.year("entry_date").alias("y")).distinct()
    if_empty = (ledger.sparkSession.range(1)
                .select(F.year(F.current_date()).alias("y"))
                .join(years.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0), how="cross")
                .select("y"))
    all_years = years.unionByName(if_empty)
    year_rows = all_years.select(
        F.lit("year").alias("dimension"), F.col("y").cast("string").alias("value"),
        F.row_number().over(Window.orderBy("y")).cast("int").alias("position"))
    months = dated.groupBy(month_name("entry_date").alias("value")).agg(F.min("entry_date").alias("first"))
    month_rows = months.select(
        F.lit("month").alias("dimension"), "value",
        F.row_number().over(Window.orderBy("first")).cast("int").alias("position"))
    return year_rows.unionByName(month_rows)


def master_lists(accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct master values per dimension with their code-point-order position."""
    values = (accounts.select(F.lit("account").alias("dimension"), F.col("account").alias("value"))
              .unionByName(categories.select(F.lit("category").alias("dimension"),
                                             F.col("category").alias("value")))
              .where(F.col("value").isNotNull()).distinct())
    ranked = global_rank(values, [F.asc("dimension"), F.asc("value")], within=["dimension"])
    return ranked.withColumn("position", F.col("position").cast("int"))


def formatted_balances(balances: DataFrame) -> DataFrame:
    """Rupee texts of each balance and a net or overdrawn label."""
    return balances.select(
        "account",
        *[format_money(F.col(c)).alias(c) for c in ["opening", "received", "spent", "closing"]],
        F.when(F.col("closing") >= 0, F.lit("Net Balance")).otherwise(F.lit("Overdrawn")).alias("label"))


def category_month_spend(ledger: DataFrame) -> DataFrame:
    """Spend and row count per exact category and calendar month that has rows."""
    return (ledger.where(F.col("entry_date").isNotNull() & F.col("category").isNotNull())
            .groupBy("category", F.date_format("entry_date", "yyyy-MM").alias("month"))
            .agg(_sum0("spent").alias("spent"), F.count(F.lit(1)).alias("entries")))


def unregistered_names(ledger: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Ledger accounts and categories missing from the masters, with their row counts.

    Values are counted first (a partial aggregate, safe for dominant values), then the few
    counted values are anti-joined with the master lists.
    """
    def one(col: str, master: DataFrame, dimension: str) -> DataFrame:
        counts = (ledger.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("entries")))
        missing = counts.join(master.select(col).where(F.col(col).isNotNull()), col, "left_anti")
        return missing.select(F.lit(dimension).alias("dimension"), F.col(col).alias("value"), "entries")
    return one("account", accounts, "account").unionByName(one("category", categories, "category"))


def repeated_vouchers(ledger: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every field but the id (nulls equal nulls).

    One hash aggregate counts each group and keeps its smallest and largest id, which is the
    whole id list for a pair. Only groups of three or more go back to the ledger (a null-safe
    join restricted to those groups) to gather their full id lists.
    """
    fields = ["entry_date", "account", "category", "description", "received", "spent"]
    groups = (ledger.groupBy(*fields)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("entry_id").alias("first_entry_id"),
                   F.max("entry_id").alias("last_entry_id"))
              .where(F.col("copies") >= 2))
    pairs = groups.where(F.col("copies") == 2).select(
        "first_entry_id", F.array("first_entry_id", "last_entry_id").alias("entry_ids"), "copies", *fields)
    larger = groups.where(F.col("copies") > 2).alias("g")
    cond = [F.col(f"g.{f}").eqNullSafe(F.col(f"l.{f}")) for f in fields]
    members = (larger.join(ledger.select("entry_id", *fields).alias("l"), cond, "inner")
               .groupBy("g.first_entry_id")
               .agg(F.sort_array(F.collect_list("l.entry_id")).alias("entry_ids")))
    big = larger.join(members, "first_entry_id").select(
        "first_entry_id", "entry_ids", "copies", *[F.col(f"g.{f}").alias(f) for f in fields])
    return pairs.unionByName(big)


def backdated_vouchers(ledger: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Vouchers keyed more than ``min_lag_days`` after their date, per account and keying month.

    The keying day is the UTC date of ``recorded_at``; rows without a date or account are left
    out. Counts and sums come from one partial-then-final aggregate.
    """
    from pettyledger.functions.dates import utc_date
    keyed_on = utc_date("recorded_at")
    lag = F.datediff(keyed_on, F.col("entry_date"))
    rows = (ledger.where(F.col("entry_date").isNotNull() & F.col("account").isNotNull())
            .select("account", F.date_format(keyed_on, "yyyy-MM").alias("keyed_month"), lag.alias("lag_days"),
                    "received", "spent")
            .where(F.col("lag_days") > min_lag_days))
    return (rows.groupBy("account", "keyed_month")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.coalesce(F.sum(F.coalesce("received", F.lit(0))), F.lit(0)).cast(MONEY_SUM).alias("received"),
                 F.coalesce(F.sum(F.coalesce("spent", F.lit(0))), F.lit(0)).cast(MONEY_SUM).alias("spent"),
                 F.max("lag_days").alias("max_lag_days")))
