"""Vouchers kept in spreadsheet workbooks: branch uploads and branch cash books.

Input is one row per sheet row (file, sheet_no, sheet, row_idx, cells, uploaded_at). Row 0 of a
sheet holds its headings, compared exactly and in any order; each later row with a filled cell is
a voucher. Layouts are one small row per workbook; vouchers never gather by workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.amounts import parse_money
from pettyledger.functions.dates import parse_date_text
from pettyledger.functions.text import clean_text, null_if_blank
from pettyledger.operators.imports import ACCEPTED, REJECTED, row_problems
from pettyledger.operators.masters import DEFAULT_CATEGORIES
from pettyledger.operators.ranking import global_rank
from pettyledger.schemas import MONEY

# Required headings, and the text column that each one fills.
HEADINGS = {"Date": "date_text", "Name": "name", "Imprest Received (₹)": "received_text",
            "Expense Category": "category", "Description": "description", "Amount Spent (₹)": "spent_text"}
SHEET_ROW_LIMIT = 1 << 20  # rows of a worksheet in the XLSX format


def _cell(position: Column) -> Column:
    """The cell at a 1-based position; null for position 0 and beyond the row's end."""
    return F.get("cells", (position - 1).cast("int"))


def voucher_layouts(sheets: DataFrame, preferred_sheet: str | None = None) -> DataFrame:
    """Per workbook the sheet that holds its vouchers, that sheet's headings, and those it lacks.

    The sheet is the one named ``preferred_sheet``, if there is one, else the first.
    """
    other = F.lit(True) if preferred_sheet is None else F.coalesce(F.col("sheet") != preferred_sheet, F.lit(True))
    top = sheets.groupBy("file").agg(
        F.min(F.struct(other.alias("other"), "sheet_no", "row_idx", "cells")).alias("top"),
        F.min("uploaded_at").alias("uploaded_at"))
    headings = F.when(F.col("top.row_idx") == 0, F.col("top.cells")).otherwise(F.array().cast("array<string>"))
    return top.select("file", "uploaded_at", F.col("top.sheet_no").alias("sheet_no"), headings.alias("headings")).withColumn(
        "missing", F.array_except(F.array(*[F.lit(h) for h in HEADINGS]), "headings"))


def voucher_texts(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per voucher with its texts as they stand in the sheet."""
    rows = sheets.where((F.col("row_idx") > 0) & F.exists("cells", lambda c: c.isNotNull())).select(
        "file", "sheet_no", "row_idx", "cells")
    return rows.join(layouts.select("file", "sheet_no", "headings"), ["file", "sheet_no"]).select(
        "file", "row_idx",
        *[_cell(F.array_position("headings", F.lit(h))).alias(name) for h, name in HEADINGS.items()])


def check_workbooks(layouts: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Per workbook whether it can be taken in, the headings it lacks, its vouchers and the unreadable ones."""
    trimmed = vouchers.select("file", *[clean_text(c).alias(c) for c in ("date_text", "received_text", "spent_text")])
    counts = row_problems(trimmed).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("bad_rows"))
    complete = F.size("missing") == 0
    bad_rows = F.coalesce("bad_rows", F.lit(0))
    return layouts.join(counts, "file", "left").select(
        "file", F.when(complete & (bad_rows == 0), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "missing", F.coalesce("rows", F.lit(0)).alias("rows"), F.when(complete, bad_rows).alias("bad_rows"))


def import_rows_of(layouts: DataFrame, vouchers: DataFrame) -> DataFrame:
    """The vouchers of workbooks with all headings as rows for the bulk import, one batch per workbook.

    Batches are numbered by file name, which decides between workbooks uploaded at the same instant.
    """
    batches = global_rank(layouts.where(F.size("missing") == 0).select("file", "uploaded_at"), [F.asc("file")], "batch_id")
    return vouchers.join(batches, "file").select(
        (F.col("batch_id") * SHEET_ROW_LIMIT + F.col("row_idx")).alias("row_ord"), "batch_id",
        F.col("file").alias("upload_file"), (F.col("row_idx") + 1).alias("row_no"), *HEADINGS.values(), "uploaded_at")


def cashbook_entries(vouchers: DataFrame, checked: DataFrame) -> DataFrame:
    """Typed vouchers of the accepted cash books; texts stay as they are, and blank amounts are null."""
    def amount(text: str) -> Column:
        return F.when(clean_text(text) != "", parse_money(text, MONEY))

    return vouchers.join(checked.where(F.col("status") == ACCEPTED), "file", "left_semi").select(
        "file", "row_idx", parse_date_text("date_text").alias("entry_date"), null_if_blank("name").alias("account"),
        amount("received_text").alias("received"), null_if_blank("category").alias("category"),
        null_if_blank("description").alias("description"), amount("spent_text").alias("spent"))


def cashbook_masters(sheets: DataFrame, checked: DataFrame, entries: DataFrame) -> DataFrame:
    """The accounts and categories that each accepted cash book allows (file, dimension, value).

    They stand in a master sheet or, without one, are those of its vouchers. Default categories
    join the latter, and replace a master sheet without its heading.
    """
    files = checked.where(F.col("status") == ACCEPTED).select("file")

    def values(dimension: str, sheet: str, heading: str, defaults: list[str]) -> DataFrame:
        rows = sheets.where(F.col("sheet") == sheet).join(files, "file", "left_semi")
        position = F.when(F.col("row_idx") == 0, F.array_position("cells", F.lit(heading)))
        masters = rows.groupBy("file").agg(F.coalesce(F.max(position), F.lit(0)).alias("position"))
        listed = rows.where("row_idx > 0").join(masters.where("position > 0"), "file").select(
            "file", _cell(F.col("position")).alias("value"))
        used = entries.join(masters, "file", "left_anti").select("file", F.col(dimension).alias("value"))
        found = listed.union(used)
        if defaults:
            without = files.join(masters.where("position > 0"), "file", "left_anti")
            found = found.union(without.select("file", F.explode(F.array(*[F.lit(d) for d in defaults]))))
        return found.where("value <> ''").distinct().select("file", F.lit(dimension).alias("dimension"), "value")

    return values("account", "Master_Names", "Allowed_Names", []).union(
        values("category", "Master_Categories", "Allowed_Categories", DEFAULT_CATEGORIES))
