"""Balance roll-forward, summaries and register maintenance on the edge ledger."""

from decimal import Decimal

from pyspark.sql import functions as F

from pettyledger.operators import balances as bal
from pettyledger.operators import masters as mst
from pettyledger.operators import summaries as summ
from pettyledger.operators.scope import Scope
from tests.helpers import EDGE_ACCOUNTS, EDGE_ROWS, accounts_df, d, ledger_df

SCOPE = Scope(years=(2026,), months=("January", "March"))


def _by_account(df):
    return {r["account"]: r for r in df.collect()}


def test_account_balances_cover_all_three_cases(spark):
    rows = _by_account(bal.account_balances(ledger_df(spark, EDGE_ROWS), accounts_df(spark, EDGE_ACCOUNTS), SCOPE))
    assert set(rows) == set(EDGE_ACCOUNTS)
    figures = {a: (r.opening, r.received, r.spent, r.closing, r.overdrawn, r.scope_empty) for a, r in rows.items()}
    assert figures["asha"] == (Decimal("900.00"), 0, Decimal("500.00"), Decimal("400.00"), False, False)
    assert figures["bela"] == (Decimal("400.00"), 0, Decimal("600.00"), Decimal("-200.00"), True, False)
    assert figures["chand"] == (0, Decimal("700.00"), Decimal("100.00"), Decimal("600.00"), False, True)
    assert figures["dev"] == (0, 0, 0, 0, False, True)


def test_scope_balances_use_one_shared_anchor(spark):
    book = ledger_df(spark, EDGE_ROWS)
    row = bal.scope_balances(book, SCOPE).first()
    assert (row.opening, row.received, row.spent, row.closing) == (1500, 0, 1100, 400)
    whole = bal.scope_balances(book, Scope()).first()
    assert (whole.opening, whole.received, whole.spent, whole.closing) == (0, 2600, 1350, 1250)


def test_scope_balances_of_empty_ledger_is_one_row_of_zeros(spark):
    row = bal.scope_balances(ledger_df(spark, []), SCOPE).collect()
    assert len(row) == 1 and row[0].closing == 0 and row[0].scope_empty


def test_summaries_in_scope(spark):
    book = ledger_df(spark, EDGE_ROWS)
    cats = {r.category: r.spent for r in summ.category_summary(book, SCOPE).collect()}
    assert cats == {"Repairs": 600, "Travel": 500}
    days = {r.entry_date: r.spent for r in summ.daily_spend(book, SCOPE).collect()}
    assert days == {d("2026-01-05"): 200, d("2026-03-03"): 900}
    ranked = [(r.category, r.rank) for r in summ.categories_by_spend(summ.category_summary(book, SCOPE)).collect()]
    assert sorted(ranked, key=lambda x: x[1]) == [("Repairs", 1), ("Travel", 2)]
    flows = {r.account: (r.inflow, r.outflow) for r in summ.account_flows(book, SCOPE).collect()}
    assert flows["bela"] == (0, Decimal("-600.00"))


def test_opening_entries_and_roster(spark):
    book, masters = ledger_df(spark, EDGE_ROWS), accounts_df(spark, EDGE_ACCOUNTS)
    assert sorted(r.entry_id for r in bal.opening_entries(book, masters, SCOPE).collect()) == [1, 5]
    roster = sorted((r.account, r.entry_id) for r in bal.account_roster(book, masters, SCOPE).collect()
                    if r.entry_id is not None)
    assert roster == [("asha", 2), ("asha", 4), ("bela", 6), ("bela", 7)]
    idle = {r.account for r in bal.account_roster(book, masters, SCOPE).collect() if r.entry_id is None}
    assert idle == {"chand", "dev"}


def test_statement_positions_are_gap_free(spark):
    rows = summ.account_statement(ledger_df(spark, EDGE_ROWS), SCOPE).orderBy("position").collect()
    assert [r.entry_id for r in rows] == [2, 4, 6, 7]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_rename_refused_for_taken_or_blank_name(spark):
    book, masters = ledger_df(spark, EDGE_ROWS), accounts_df(spark, EDGE_ACCOUNTS)
    for new in ["bela", "   "]:
        renamed, master = mst.rename_account(book, masters, "asha", new)
        assert sorted(r.account for r in master.collect()) == sorted(EDGE_ACCOUNTS)
        assert renamed.where(F.col("account") == "asha").count() == 4
    renamed, master = mst.rename_account(book, masters, "asha", " esha ")
    assert renamed.where(F.col("account") == "esha").count() == 4
    assert "esha" in {r.account for r in master.collect()}


def test_register_is_case_sensitive_and_purge_keeps_last_account(spark):
    masters = accounts_df(spark, EDGE_ACCOUNTS)
    names = {r.account for r in mst.register_accounts(masters, ["Asha", " asha ", "", None]).collect()}
    assert names == set(EDGE_ACCOUNTS) | {"Asha"}
    book, master = mst.purge_account(ledger_df(spark, EDGE_ROWS), masters, "bela")
    assert book.count() == 5 and master.count() == 3
    only = accounts_df(spark, ["asha"])
    book, master = mst.purge_account(ledger_df(spark, EDGE_ROWS), only, "asha")
    assert book.count() == 8 and master.count() == 1


def test_monthly_close_and_overdrafts(spark):
    book = ledger_df(spark, EDGE_ROWS)
    months = {(r.account, r.month): (r.opening, r.closing) for r in bal.monthly_account_balances(book).collect()}
    assert months[("chand", "2026-03")] == (600, 600)
    assert months[("asha", "2026-02")] == (700, 1150)
    od = {r.account: r for r in bal.overdrawn_accounts(book).collect()}
    assert set(od) == {"bela"}
    assert od["bela"].first_overdrawn_date == d("2026-03-03") and od["bela"].lowest_balance == -200


def test_monthly_close_runs_to_the_latest_dated_row_of_any_account(spark):
    rows = EDGE_ROWS + [(9, "2026-06-10", None, 5, "Travel", "unassigned", 0)]
    months = {(r.account, r.month) for r in bal.monthly_account_balances(ledger_df(spark, rows)).collect()}
    assert ("dev", "2026-06") not in months and ("chand", "2026-06") in months and ("asha", "2026-06") in months
    assert all(a is not None for a, _ in months)


def test_selected_accounts_limit_the_roster_and_the_overall_row(spark):
    scope = Scope(years=(2026,), months=("January", "March"), accounts=("bela", "chand"))
    book, masters = ledger_df(spark, EDGE_ROWS), accounts_df(spark, EDGE_ACCOUNTS)
    rows = _by_account(bal.account_balances(book, masters, scope))
    assert set(rows) == {"bela", "chand"}
    overall = bal.scope_balances(book, scope).first()
    # bela's March rows are in scope; chand has none, so the shared anchor is 2026-03-03
    assert (overall.opening, overall.received, overall.spent, overall.closing) == (1000, 0, 600, 400)
