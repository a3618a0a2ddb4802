"""Plan shape: filters reach the scan, no Python evaluation, no single-partition exchanges."""

import os

import pytest

from pettyledger.operators.scope import Scope
from pettyledger.plans import edits as ED
from pettyledger.plans import ledger as L
from pettyledger.plans import reconciliation as R

SCOPE = Scope(years=(2024, 2025), months=("March", "July"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filter_reaches_the_parquet_scan(spark, data_root):
    plan = plan_text(L.scope_entries(spark, os.path.join(data_root, "sf0.01"), SCOPE))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(entry_date,2024-03-01)" in plan


def test_projection_is_pruned_at_the_scan(spark, data_root):
    plan = plan_text(L.daily_spend(spark, os.path.join(data_root, "sf0.01"), SCOPE))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "recorded_at" not in scan


QUERIES = {
    "reconciliation": lambda s, b: R.reconciliation(s, b),
    "duplicates": R.duplicate_invoice_lines,
    "supplier_summary": R.supplier_recon_summary,
    "account_balances": lambda s, b: L.account_balances(s, b, SCOPE),
    "scope_balances": lambda s, b: L.scope_balances(s, b, SCOPE),
    "monthly_close": L.monthly_account_balances,
    "overdrawn": L.overdrawn_accounts,
    "edit_changes": ED.edit_changes,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_and_no_single_partition(spark, data_root, name):
    plan = plan_text(QUERIES[name](spark, os.path.join(data_root, "sf0.01")))
    for marker in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert marker not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only a global aggregate's partial results (one row per task) may meet in one task
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], lines[i + 1]


def test_reconciliation_join_reuses_the_aggregate_partitioning(spark, data_root):
    df = R.reconciliation(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    join_block = plan[plan.index("SortMergeJoin"):]
    first_child = join_block.split("\n")[1:4]
    assert not any("Exchange" in line for line in first_child)
