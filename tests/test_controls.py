"""Budgets, approvals, restated balances and tax credits on small ledgers with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pettyledger.operators import balances, controls, reconcile
from pettyledger.schemas import BUDGETS, LEDGER_ENTRIES, VOUCHER_APPROVALS
from tests.helpers import EPOCH, d, ledger_df, money


def test_budget_lines_add_up_and_missing_ones_stay_null(spark):
    ledger = ledger_df(spark, [(1, "2026-01-05", "a", 0, "Tea", "", 60), (2, "2026-01-31", "a", 0, "Tea", "", 45),
                               (3, "2026-01-05", "A", 0, "Tea", "", None), (4, None, "a", 0, "Tea", "", 9)])
    budgets = spark.createDataFrame(
        [(1, "a", "Tea", d("2026-01-01"), money(120)), (2, "a", "Tea", d("2026-01-09"), money(-20)),
         (3, "b", "Tea", d("2026-02-01"), None), (4, None, "Tea", d("2026-02-01"), money(1))], BUDGETS)
    assert sorted(map(tuple, controls.budget_use(ledger, budgets).collect())) == [
        ("A", "Tea", "2026-01", None, D("0.00"), None, None),
        ("a", "Tea", "2026-01", D("100.00"), D("105.00"), True, D("5.00")),
        ("b", "Tea", "2026-02", D("0.00"), D("0.00"), False, D("0.00"))]


def test_only_named_and_dated_approvals_count(spark):
    ledger = ledger_df(spark, [(1, None, "a", 0, "", "", 5), (2, None, "a", 0, "", "", 7), (3, None, None, 0, "", "", None)])
    at = [EPOCH + dt.timedelta(days=n) for n in (-2, 3, 9)]
    approvals = spark.createDataFrame([(1, 1, "x", at[2]), (2, 1, "y", at[1]), (3, 1, " \t", at[0]), (4, 2, "x", None),
                                       (5, 8, "x", at[0])], VOUCHER_APPROVALS)
    found = {r.account: tuple(r)[1:] for r in controls.approval_audit(ledger, approvals).collect()}
    assert found == {"a": (2, 1, D("7.00"), 3), None: (1, 1, D("0.00"), None)}


def test_late_vouchers_restate_every_month_until_recorded(spark):
    def at(text):
        return dt.datetime.fromisoformat(text + "+00:00")

    rows = [(1, d("2026-01-10"), "a", money(100), "", "", None, at("2026-01-31T23:59:59")),
            (2, d("2026-01-11"), "a", None, "", "", money(30), at("2026-03-01T00:00:00")),
            (3, d("2026-04-02"), "a", money(1), "", "", None, at("2026-03-20T00:00:00"))]
    ledger = spark.createDataFrame(rows, LEDGER_ENTRIES)
    found = controls.restated_closings(ledger, balances.monthly_account_balances(ledger)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("2026-01", 100, 70, -30, 1), ("2026-02", 100, 70, -30, 1), ("2026-03", 70, 70, 0, 0), ("2026-04", 71, 71, 0, 0)]


def test_tax_credits_by_first_period_and_standing(spark):
    recon = spark.createDataFrame(
        [("I1", "G", "matched", D(5)), ("I2", "G", "mismatched", D(2)), ("I3", "G", "matched", D(1)),
         (None, "G", "missing_in_books", D(4)), ("I9", "G", "missing_in_portal", None)],
        "invoice_key string, gstin_key string, status string, portal_igst decimal(20,6)").selectExpr(
        "*", "portal_igst as portal_cgst", "cast(0 as decimal(20,6)) as portal_sgst")
    lines = spark.createDataFrame(
        [(1, "i1 ", "g", "012026", " YES"), (2, "I1", "G", "022026", "yes"), (3, "I2", "G", "012026", "Yes"),
         (4, "I3", "G", "012026", "Yes"), (5, "I3", "G", "012026", None), (6, " ", "G", "022026", "Yes")],
        "row_ord long, invoice_no string, gstin string, return_period string, itc_available string")
    found = reconcile.tax_credit_by_period(recon, lines).collect()
    assert sorted((r.return_period, r.standing, r.invoices, r.total_tax) for r in found) == [
        ("012026", "blocked", 1, 2), ("012026", "claimable", 1, 10), ("012026", "disputed", 1, 4), ("022026", "unbooked", 1, 8)]
