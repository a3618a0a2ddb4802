"""Declared-schema reads, write guards, snapshots and gap-free ranks."""

import datetime as dt
import os

import pytest
from pettyledger.plans import ledger as L
from pettyledger.sources.tables import SchemaMismatch, read_table


def test_read_table_rejects_a_missing_or_mistyped_column(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "x")], "entry_id long, account string").write.parquet(
        os.path.join(folder, "ledger_entries.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column entry_date"):
        read_table(spark, folder, "ledger_entries")
    spark.createDataFrame([("a",)], "account string").write.parquet(os.path.join(folder, "category_master.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column category"):
        read_table(spark, folder, "category_master")


def test_masters_fall_back_to_the_ledger(spark, data_root, tmp_path):
    folder = str(tmp_path)
    read_table(spark, os.path.join(data_root, "sf0.001"), "ledger_entries").write.parquet(
        os.path.join(folder, "ledger_entries.parquet"))
    cats = {r.category for r in L.categories(spark, folder).collect()}
    assert {"Office Supplies", "Local Travel", "Refreshments", "Internet Bill", "Repairs"} <= cats
    accounts = {r.account for r in L.accounts(spark, folder).collect()}
    assert None not in accounts and len(accounts) > 1


def test_store_refuses_its_input_and_existing_targets(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        L.write_book(spark, base, os.path.join(base, "copy"))
    out = os.path.join(str(tmp_path), "book")
    stored = L.write_book(spark, base, out)
    assert stored.count() == read_table(spark, base, "ledger_entries").count()
    assert sorted(os.listdir(out))[:3] == ["account_master", "category_master", "ledger_entries"]
    with pytest.raises(FileExistsError):
        L.write_book(spark, base, out)


def test_snapshot_copies_all_tables_and_refuses_an_existing_label(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    at = dt.datetime(2026, 7, 1, 9, 30, 5)
    counts = {r.table_name: r.row_count for r in L.snapshot(spark, base, str(tmp_path), at).collect()}
    assert os.path.isdir(os.path.join(str(tmp_path), "01-07-2026_09-30-05"))
    assert counts["ledger_entries"] == read_table(spark, base, "ledger_entries").count()
    with pytest.raises(FileExistsError):
        L.snapshot(spark, base, str(tmp_path), at)
    with pytest.raises(FileNotFoundError):
        L.snapshot(spark, str(tmp_path), str(tmp_path), at)
