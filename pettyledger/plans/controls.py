"""Control reports over the stored cash book, its budgets and its approval records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pettyledger.operators import balances, controls
from pettyledger.session import new_output_dir
from pettyledger.sources.tables import read_table, write_new


def account_category_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return controls.budget_use(read_table(spark, base_dir, "ledger_entries"), read_table(spark, base_dir, "budgets"))


def restated_month_closings(spark: SparkSession, base_dir: str) -> DataFrame:
    book = read_table(spark, base_dir, "ledger_entries")
    return controls.restated_closings(book, balances.monthly_account_balances(book))


def run_approval_audit(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Audit approvals per account, and store the unapproved vouchers and the approvals without a voucher."""
    book, approvals = read_table(spark, base_dir, "ledger_entries"), read_table(spark, base_dir, "voucher_approvals")
    write_new(book.join(controls.first_approvals(approvals), "entry_id", "left_anti"), os.path.join(out_dir, "unapproved"))
    write_new(approvals.join(book.select("entry_id"), "entry_id", "left_anti"), os.path.join(out_dir, "without_voucher"))
    return controls.approval_audit(book, approvals)


def approval_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_approval_audit(spark, base_dir, new_output_dir(spark, "approval_audit"))
