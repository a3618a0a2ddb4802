"""A stored cash book: the ledger by year, both master lists, and one file that makes them a book.

``tables.json`` is written last and names the three tables. A folder without it was left by a job
that didn't finish, and its tables are not found by readers. With it, a folder can be read wherever
a folder of ``<table>.parquet`` files can, so each job may go on from what an earlier one stored.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.schemas import LEDGER_COLUMNS
from pettyledger.sources.tables import COMMIT_FILE, committed_tables, path_exists, write_new, write_text

BOOK_TABLES = ["ledger_entries", "account_master", "category_master"]


def in_date_order(ledger: DataFrame) -> DataFrame:
    """Deal the ledger to files by date; costs a shuffle, and a pass to find the bounds."""
    n = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ledger.repartitionByRange(n, F.asc_nulls_last("entry_date"), "entry_id")


def has_single_keys(spark: SparkSession, base_dir: str) -> bool:
    """Whether the folder holds a stored book whose ledger is known to have one row per key."""
    return committed_tables(spark, base_dir).get("ledger_entries", {}).get("single_keys", False)


def store_book(spark: SparkSession, out_dir: str, ledger: DataFrame,
               masters: Callable[[DataFrame], tuple[DataFrame, DataFrame]], single_keys: bool = False) -> DataFrame:
    """Store a ledger with ``recorded_at`` and the masters that ``masters`` derives from the stored ledger.

    The ledger is partitioned by year, and each file is ordered by date, then id. Other files may
    already lie in ``out_dir``, but no book. ``single_keys`` notes that the ledger has one row per key.
    Returns the stored ledger with ``year``.
    """
    if path_exists(spark, f"{out_dir}/{COMMIT_FILE}"):
        raise FileExistsError(f"{out_dir}/{COMMIT_FILE}")
    rows = ledger.select(*LEDGER_COLUMNS, "recorded_at", F.year("entry_date").alias("year"))
    # led by the year, as the partitioned writer would otherwise sort again by it alone
    rows = rows.sortWithinPartitions("year", F.asc_nulls_last("entry_date"), "entry_id")
    paths = {name: f"{out_dir}/{name}" for name in BOOK_TABLES}
    write_new(rows, paths["ledger_entries"], partition_by=["year"])
    # the schema is known, and an empty ledger has no file that could tell it
    stored = spark.read.schema(rows.schema).parquet(paths["ledger_entries"])
    for name, master in zip(BOOK_TABLES[1:], masters(stored), strict=True):
        write_new(master, paths[name])
    tables = {name: {"path": name, "schema": schema.jsonValue()} for name, schema in (
        ("ledger_entries", rows.drop("year").schema), *((n, spark.read.parquet(paths[n]).schema) for n in BOOK_TABLES[1:]))}
    tables["ledger_entries"]["single_keys"] = single_keys
    write_text(spark, f"{out_dir}/{COMMIT_FILE}", json.dumps(tables))
    return stored
