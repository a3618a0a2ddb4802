"""Jobs that keep a stored cash book in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pettyledger.operators import upkeep
from pettyledger.plans.ledger import accounts, categories, dated_ledger
from pettyledger.schemas import LEDGER_COLUMNS
from pettyledger.session import new_output_dir
from pettyledger.sources.book import store_book
from pettyledger.sources.tables import read_table, write_new

YEAR_END = dt.date(2025, 3, 31)


def run_year_end(spark: SparkSession, base_dir: str, closing_day: dt.date, out_dir: str) -> DataFrame:
    """Close the books on a day: ``archive`` and ``book`` under ``out_dir`` are both books. Returns the new ledger."""
    masters = accounts(spark, base_dir), categories(spark, base_dir)
    archived, going_on = upkeep.close_year(dated_ledger(spark, base_dir), closing_day)
    store_book(spark, f"{out_dir}/archive", archived, lambda _: masters)
    return store_book(spark, f"{out_dir}/book", going_on, lambda _: masters).select(*LEDGER_COLUMNS)


def close_financial_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger that opens with the balances of 31 March 2025."""
    return run_year_end(spark, base_dir, YEAR_END, new_output_dir(spark, "year_end"))


def run_name_repair(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Put registered names in place of misspelt ones; returns the ledger with ``repaired``.

    ``out_dir`` gets the repaired book, and for each column the unregistered values, with the replacement
    of those that have one.
    """
    ledger, masters = dated_ledger(spark, base_dir), {"account": accounts(spark, base_dir), "category": categories(spark, base_dir)}
    repairs = {column: spark.read.parquet(write_new(upkeep.name_repairs(ledger, master, column), f"{out_dir}/{column}_names"))
               for column, master in masters.items()}
    repaired = spark.read.parquet(write_new(upkeep.with_repaired_names(ledger, repairs), f"{out_dir}/rows"))
    store_book(spark, f"{out_dir}/book", repaired, lambda _: tuple(masters.values()))
    return repaired.select(*LEDGER_COLUMNS, "repaired")


def repair_ledger_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_name_repair(spark, base_dir, new_output_dir(spark, "name_repair"))


def repeated_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import sheets that were uploaded again under a new batch number."""
    return upkeep.repeated_uploads(read_table(spark, base_dir, "import_rows"))
