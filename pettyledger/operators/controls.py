"""Controls over the cash book: budgets, approvals, and balances restated by late vouchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pettyledger.functions.dates import utc_date
from pettyledger.functions.text import clean_text
from pettyledger.schemas import MONEY_SUM


def budget_use(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend against budget per account, category and month found in either table.

    Rows without an account, category or date are left out. Without a budget line, budget, overrun
    and over_by are null.
    """
    keys = ["account", "category", "month"]

    def monthly(df: DataFrame, date: str, amount: str, name: str) -> DataFrame:
        return df.dropna(subset=["account", "category", date]).groupBy(
            "account", "category", F.trunc(date, "month").alias("month")).agg(
            F.sum(F.coalesce(amount, F.lit(0))).cast(MONEY_SUM).alias(name))

    spend = monthly(ledger, "entry_date", "spent", "spent")
    planned = monthly(budgets.withColumnRenamed("month", "day"), "day", "amount", "budget")
    both = spend.join(planned, keys, "full_outer").withColumn("spent", F.coalesce("spent", F.lit(0)).cast(MONEY_SUM))
    return both.select("account", "category", F.date_format("month", "yyyy-MM").alias("month"), "budget", "spent",
                       (F.col("spent") > F.col("budget")).alias("overrun"),
                       F.greatest(F.col("spent") - F.col("budget"), F.when(F.col("budget").isNotNull(), F.lit(0)))
                       .cast(MONEY_SUM).alias("over_by"))


def first_approvals(approvals: DataFrame) -> DataFrame:
    """The earliest approval of each voucher that names who gave it and when."""
    return approvals.where((clean_text("approved_by") != "") & F.col("approved_at").isNotNull()).groupBy("entry_id").agg(
        F.min("approved_at").alias("approved_at"))


def approval_audit(ledger: DataFrame, approvals: DataFrame) -> DataFrame:
    """Per account: vouchers, those nobody approved and their spend, and the longest wait in days."""
    rows = ledger.select("entry_id", "account", "spent", "recorded_at").join(first_approvals(approvals), "entry_id", "left")
    missing = F.col("approved_at").isNull()
    return rows.groupBy("account").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(missing).alias("unapproved"),
        F.coalesce(F.sum(F.when(missing, F.col("spent"))), F.lit(0)).cast(MONEY_SUM).alias("unapproved_spent"),
        F.max(F.datediff(utc_date("approved_at"), utc_date("recorded_at"))).cast("long").alias("longest_wait_days"))


def restated_closings(ledger: DataFrame, closings: DataFrame) -> DataFrame:
    """Each month-end balance beside the one known at that month's end.

    A voucher is known from the later of its own month and the month it was recorded in, so both
    balances are running sums over months, and no voucher is repeated for the months it is late in.
    """
    known_from = F.greatest(F.trunc("entry_date", "month"), F.trunc(utc_date("recorded_at"), "month"))
    net = F.coalesce("received", F.lit(0)) - F.coalesce("spent", F.lit(0))
    rows = ledger.where("entry_date is not null and account is not null").select(
        "account", net.alias("net"), F.explode(F.array(
            F.struct(F.trunc("entry_date", "month").alias("month"), F.lit(1).alias("dated"), F.lit(0).alias("known")),
            F.struct(known_from.alias("month"), F.lit(0).alias("dated"), F.lit(1).alias("known")))).alias("at"))
    monthly = rows.groupBy("account", F.date_format("at.month", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("net") * F.col("at.known")).alias("net"), F.sum(F.col("at.dated") - F.col("at.known")).alias("late"))
    so_far = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = F.coalesce(F.sum("net").over(so_far), F.lit(0)).cast(MONEY_SUM)
    return closings.select("account", "month", "closing").join(monthly, ["account", "month"], "left").select(
        "account", "month", reported.alias("reported"), "closing",
        F.coalesce(F.sum("late").over(so_far), F.lit(0)).alias("late_entries")).select(
        "account", "month", "reported", "closing",
        (F.col("closing") - F.col("reported")).cast(MONEY_SUM).alias("restated_by"), "late_entries")
