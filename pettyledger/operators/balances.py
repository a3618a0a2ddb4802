"""Balance roll-forward: per account, for the whole scope, per month, and overdraft history.

Every balance first collapses the ledger to one row per (account, day) with a partial then
final aggregate. That step is skew-proof (a dominant account is reduced on every task before
the shuffle) and shrinks the data to at most accounts x days rows, so the windows and joins
that follow never hold more than one account's days in a task.

Balance rules: for an account's rows T and its in-scope rows S, when S is non-empty the
opening is the net of T's rows dated strictly before S's earliest date, and received and spent
sum over S. When S is empty the opening is 0, received and spent are lifetime sums over T, and
``scope_empty`` is true. Closing is opening + received - spent; overdrawn means closing < 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pettyledger.operators.scope import Scope, period_test, scope_test
from pettyledger.schemas import MONEY_SUM

def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def daily_totals(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Received and spent per ``by`` columns and day, null amounts as 0 (null days kept)."""
    return (ledger.groupBy(*by, "entry_date")
            .agg(F.sum(F.coalesce("received", F.lit(0))).alias("r"),
                 F.sum(F.coalesce("spent", F.lit(0))).alias("s")))


def _roll_forward(daily: DataFrame, scope: Scope, by: list[str]) -> DataFrame:
    """Balance figures per ``by`` group (an empty ``by`` gives one row) from daily totals.

    The anchor (earliest in-scope day) is an aggregate per group joined back to the daily
    totals; for the single overall group it is one row, broadcast to every task.
    """
    flagged = daily.withColumn("_in", period_test(scope, "entry_date"))
    anchors = flagged.groupBy(*by).agg(F.min(F.when(F.col("_in"), F.col("entry_date"))).alias("_anchor"))
    anchored = (flagged.join(anchors, by, "inner") if by
                else flagged.crossJoin(F.broadcast(anchors)))
    before = F.col("entry_date") < F.col("_anchor")
    sums = anchored.groupBy(*by).agg(
        F.max(F.col("_in").cast("int")).alias("_has_s"),
        F.sum(F.when(before, F.col("r") - F.col("s"))).alias("_open"),
        F.sum(F.when(F.col("_in"), F.col("r"))).alias("_sr"),
        F.sum(F.when(F.col("_in"), F.col("s"))).alias("_ss"),
        F.sum("r").alias("_tr"), F.sum("s").alias("_ts"))
    has_s = F.coalesce(F.col("_has_s"), F.lit(0)) == 1
    out = sums.select(
        *by,
        F.when(has_s, F.coalesce("_open", F.lit(0))).otherwise(F.lit(0)).cast(MONEY_SUM).alias("opening"),
        F.when(has_s, F.coalesce("_sr", F.lit(0))).otherwise(F.coalesce("_tr", F.lit(0))).cast(MONEY_SUM).alias("received"),
        F.when(has_s, F.coalesce("_ss", F.lit(0))).otherwise(F.coalesce("_ts", F.lit(0))).cast(MONEY_SUM).alias("spent"),
        (~has_s).alias("scope_empty"))
    return _with_closing(out)


def _with_closing(df: DataFrame) -> DataFrame:
    closing = (F.col("opening") + F.col("received") - F.col("spent")).cast(MONEY_SUM)
    return (df.withColumn("closing", closing)
              .withColumn("overdrawn", F.col("closing") < 0))


def roster(accounts: DataFrame, scope: Scope) -> DataFrame:
    """The accounts a per-account report lists: the selected ones, else every master account."""
    names = accounts.select("account").where(F.col("account").isNotNull()).distinct()
    if scope.accounts:
        names = names.where(F.col("account").isin(list(scope.accounts)))
    return names


def account_balances(ledger: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """One row per roster account (idle ones included) with its rolled-forward balance.

    Ledger names absent from the master get no row; accounts compare exactly.
    """
    names = roster(accounts, scope)
    rows = ledger.where(F.col("account").isNotNull()).select("account", "entry_date", "received", "spent")
    figures = _roll_forward(daily_totals(rows, ["account"]), scope, ["account"])
    joined = names.join(figures, "account", "left")
    return joined.select(
        "account",
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in ["opening", "received", "spent", "closing"]],
        F.coalesce("overdrawn", F.lit(False)).alias("overdrawn"),
        F.coalesce("scope_empty", F.lit(True)).alias("scope_empty"))


def scope_balances(ledger: DataFrame, scope: Scope) -> DataFrame:
    """One row for all selected accounts together, with one shared anchor date.

    With no account selected every row counts, unregistered and null accounts included. An
    empty ledger gives one row of zeros with ``scope_empty`` true.
    """
    rows = ledger.where(F.col("account").isin(list(scope.accounts))) if scope.accounts else ledger
    daily = daily_totals(rows.select("entry_date", "received", "spent"), [])
    figures = _roll_forward(daily, scope, [])
    one = ledger.sparkSession.range(1).select(F.lit(1).alias("_k"))
    joined = one.join(figures.withColumn("_k", F.lit(1)), "_k", "left")
    return joined.select(
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in ["opening", "received", "spent", "closing"]],
        F.coalesce("overdrawn", F.lit(False)).alias("overdrawn"),
        F.coalesce("scope_empty", F.lit(True)).alias("scope_empty"))


def account_anchors(ledger: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Earliest in-scope date per roster account that has in-scope rows."""
    names = roster(accounts, scope)
    anchors = (ledger.where(scope_test(scope))
               .groupBy("account").agg(F.min("entry_date").alias("anchor"))
               .where(F.col("anchor").isNotNull()))
    return anchors.join(names, "account", "left_semi")


def opening_entries(ledger: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Entries dated before their account's anchor: the rows behind each opening balance."""
    anchors = account_anchors(ledger, accounts, scope)
    return (ledger.join(anchors, "account", "inner")
            .where(F.col("entry_date") < F.col("anchor"))
            .select("account", "entry_id"))


def account_roster(ledger: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Each roster account with its in-scope entry ids; an idle account gives one null id.

    Written as an inner join plus an anti join rather than a left join from the small roster,
    so that adaptive execution may split a dominant account's rows across tasks.
    """
    names = roster(accounts, scope)
    scoped = ledger.where(scope_test(scope)).select("account", "entry_id")
    active = scoped.join(names, "account", "inner")
    idle = (names.join(scoped.select("account").distinct(), "account", "left_anti")
            .select("account", F.lit(None).cast("long").alias("entry_id")))
    return active.unionByName(idle)


def monthly_account_balances(ledger: DataFrame) -> DataFrame:
    """Opening, receipts, spend and closing per account and calendar month, gaps included.

    Months run from each account's first month to the latest month of any dated row.
    """
    rows = ledger.where(F.col("entry_date").isNotNull() & F.col("account").isNotNull())
    monthly = (rows.groupBy("account", F.trunc("entry_date", "month").alias("m"))
               .agg(F.sum(F.coalesce("received", F.lit(0))).alias("r"),
                    F.sum(F.coalesce("spent", F.lit(0))).alias("s")))
    first = monthly.groupBy("account").agg(F.min("m").alias("first_m"))
    last = (ledger.where(F.col("entry_date").isNotNull())
            .agg(F.trunc(F.max("entry_date"), "month").alias("last_m")))
    grid = (first.crossJoin(F.broadcast(last))
            .select("account", F.explode(F.sequence("first_m", "last_m", F.expr("INTERVAL 1 MONTH"))).alias("m")))
    full = grid.join(monthly, ["account", "m"], "left").fillna(0, subset=["r", "s"])
    w = Window.partitionBy("account").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("r") - F.col("s")
    rolled = full.withColumn("_close", F.sum(net).over(w))
    return rolled.select(
        "account", F.date_format("m", "yyyy-MM").alias("month"),
        (F.col("_close") - net).cast(MONEY_SUM).alias("opening"),
        F.col("r").cast(MONEY_SUM).alias("received"),
        F.col("s").cast(MONEY_SUM).alias("spent"),
        F.col("_close").cast(MONEY_SUM).alias("closing"))


def overdrawn_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts whose day-end balance fell below zero, with the first such day and the low."""
    rows = ledger.where(F.col("entry_date").isNotNull() & F.col("account").isNotNull())
    daily = daily_totals(rows.select("account", "entry_date", "received", "spent"), ["account"])
    w = Window.partitionBy("account").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.withColumn("bal", F.sum(F.col("r") - F.col("s")).over(w))
    per = balances.groupBy("account").agg(
        F.min(F.when(F.col("bal") < 0, F.col("entry_date"))).alias("first_overdrawn_date"),
        F.min("bal").cast(MONEY_SUM).alias("lowest_balance"),
        F.max_by("bal", "entry_date").cast(MONEY_SUM).alias("closing"))
    return per.where(F.col("first_overdrawn_date").isNotNull())


