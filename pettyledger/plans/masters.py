"""Master-list maintenance jobs: register, rename and purge, each storing its result."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pettyledger.operators import masters as mst
from pettyledger.plans.ledger import accounts, categories, dated_ledger
from pettyledger.sources.book import store_book
from pettyledger.sources.tables import write_new


def register_accounts(spark: SparkSession, base_dir: str, names: Iterable[str | None], out_dir: str) -> DataFrame:
    """Add new account names and store the updated account master under ``out_dir``."""
    path = os.path.join(out_dir, "account_master")
    write_new(mst.register_accounts(accounts(spark, base_dir), names), path)
    return spark.read.parquet(path)


def register_categories(spark: SparkSession, base_dir: str, names: Iterable[str | None], out_dir: str) -> DataFrame:
    """Add new categories and store the updated category master under ``out_dir``."""
    path = os.path.join(out_dir, "category_master")
    write_new(mst.register_categories(categories(spark, base_dir), names), path)
    return spark.read.parquet(path)


def rename_account(spark: SparkSession, base_dir: str, old: str, new: str, out_dir: str) -> DataFrame:
    """Rename an account everywhere, store the book, return (entry_id, account)."""
    book, master = mst.rename_account(dated_ledger(spark, base_dir), accounts(spark, base_dir), old, new)
    masters = master, categories(spark, base_dir)
    return store_book(spark, out_dir, book, lambda _: masters).select("entry_id", "account")


def purge_account(spark: SparkSession, base_dir: str, name: str, out_dir: str) -> DataFrame:
    """Remove an account and its entries, store the book, return the survivors."""
    book, master = mst.purge_account(dated_ledger(spark, base_dir), accounts(spark, base_dir), name)
    masters = master, categories(spark, base_dir)
    return store_book(spark, out_dir, book, lambda _: masters).select("entry_id", "account")
