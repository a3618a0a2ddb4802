"""Jobs over uploaded voucher workbooks: check them, import them, and load branch cash books.

The table ``uploaded_sheets`` holds the workbooks' rows; the part of a file's name before the first
slash tells what it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.operators import voucher_sheets as vs
from pettyledger.operators.imports import REJECTED
from pettyledger.plans.imports import run_import
from pettyledger.session import new_output_dir
from pettyledger.sources.tables import read_table, write_new
from pettyledger.sources.workbooks import read_uploads


def _sheets(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return read_table(spark, base_dir, "uploaded_sheets").where(F.col("file").startswith(f"{kind}/"))


def voucher_workbook_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded voucher workbook: can it be imported, what does it lack, how many rows are unreadable."""
    sheets = _sheets(spark, base_dir, "imports")
    layouts = vs.voucher_layouts(sheets)
    return vs.check_workbooks(layouts, vs.voucher_texts(sheets, layouts))


def _readable(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode a folder of XLSX files once; their rows, and a rejection for each unreadable file."""
    sheets = spark.read.parquet(write_new(read_uploads(spark, folder), os.path.join(out_dir, "decoded")))
    damaged = sheets.where("sheet is null").select("file").distinct()
    rejected = damaged.select("file", F.lit(REJECTED).alias("status"), F.array(F.lit("workbook")).alias("missing"),
                              F.lit(0).cast("long").alias("rows"), F.lit(None).cast("long").alias("bad_rows"))
    return sheets.join(damaged, "file", "left_anti"), rejected


def run_workbook_import(spark: SparkSession, base_dir: str, out_dir: str, folder: str | None = None) -> DataFrame:
    """Import all uploaded voucher workbooks and return the stored, merged ledger.

    They are the XLSX files under ``folder`` or, without one, those of ``uploaded_sheets``. Besides what every
    import writes, ``out_dir`` gets the rejected workbooks with what they lack; a damaged file lacks its workbook.
    """
    sheets, damaged = _readable(spark, folder, out_dir) if folder else (_sheets(spark, base_dir, "imports"), None)
    layouts = vs.voucher_layouts(sheets)
    vouchers = vs.voucher_texts(sheets, layouts)
    rejected = vs.check_workbooks(layouts, vouchers).where(F.col("status") == REJECTED)
    write_new(rejected.union(damaged) if folder else rejected, os.path.join(out_dir, "rejected_workbooks"))
    rows = spark.read.parquet(write_new(vs.import_rows_of(layouts, vouchers), os.path.join(out_dir, "import_rows")))
    return run_import(spark, base_dir, out_dir, rows)


def import_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_workbook_import(spark, base_dir, new_output_dir(spark, "import_workbooks"))


def run_cashbook_load(spark: SparkSession, base_dir: str, out_dir: str,
                      folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all branch cash books; returns the stored ledger and master lists.

    They are the XLSX files under ``folder`` or, without one, those of ``uploaded_sheets``.
    ``out_dir`` also gets the rejected workbooks with the headings they lack and their unreadable rows.
    """
    sheets, damaged = _readable(spark, folder, out_dir) if folder else (_sheets(spark, base_dir, "cashbooks"), None)
    layouts = vs.voucher_layouts(sheets, preferred_sheet="Transactions")
    vouchers = vs.voucher_texts(sheets, layouts)
    checked = spark.read.parquet(write_new(vs.check_workbooks(layouts, vouchers), os.path.join(out_dir, "workbooks")))
    rejected = checked.where(F.col("status") == REJECTED)
    write_new(rejected.union(damaged) if folder else rejected, os.path.join(out_dir, "rejected_workbooks"))
    entries = spark.read.parquet(write_new(vs.cashbook_entries(vouchers, checked), os.path.join(out_dir, "entries")))
    masters = write_new(vs.cashbook_masters(sheets, checked, entries), os.path.join(out_dir, "masters"))
    return entries, spark.read.parquet(masters)


def load_cashbook_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_cashbook_load(spark, base_dir, new_output_dir(spark, "cashbooks"))[0]


def cashbook_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_cashbook_load(spark, base_dir, new_output_dir(spark, "cashbooks"))[1]
