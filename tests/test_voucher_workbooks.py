"""Voucher workbooks with misplaced, missing and repeated headings; all sheets are made up for these tests."""

from decimal import Decimal

from pettyledger.operators import imports as imp
from pettyledger.operators import voucher_sheets as vs
from pettyledger.schemas import UPLOADED_SHEETS
from tests.helpers import EPOCH, d, ledger_df

HEADINGS = list(vs.HEADINGS)


def sheets_df(spark, sheets):
    """sheets: (file, sheet_no, sheet, {row_idx: cells})."""
    rows = [(file, no, name, i, cells, EPOCH) for file, no, name, rows in sheets for i, cells in rows.items()]
    return spark.createDataFrame(rows, UPLOADED_SHEETS)


def check(sheets, preferred=None):
    layouts = vs.voucher_layouts(sheets, preferred)
    vouchers = vs.voucher_texts(sheets, layouts)
    return layouts, vouchers, vs.check_workbooks(layouts, vouchers)


def test_verdicts_name_missing_headings_and_count_bad_rows(spark):
    voucher = ["2026-01-05", "asha", "10", "Travel", "taxi", None]
    sheets = sheets_df(spark, [
        ("good", 0, "A", {0: HEADINGS[::-1] + ["Date"], 3: voucher[::-1] + ["no date"], 4: [None] * 7}),
        ("good", 1, "B", {0: ["Date"], 1: ["bad"]}),
        ("bad value", 0, "A", {0: HEADINGS, 1: voucher, 2: ["31/02/2024", *voucher[1:]], 3: ["", "x"]}),
        ("lacks two", 2, "A", {0: ["Date ", None, *HEADINGS[2:], "Name"], 1: voucher}),
        ("no headings", 0, "A", {1: voucher}),
        ("no headings", 1, "B", {0: HEADINGS}),
        ("empty", 0, "A", {0: HEADINGS})])
    found = {r.file: (r.status, r.missing, r.rows, r.bad_rows) for r in check(sheets)[2].collect()}
    assert found == {
        "good": ("accepted", [], 1, 0), "bad value": ("rejected", [], 3, 1), "lacks two": ("rejected", ["Date"], 1, None),
        "no headings": ("rejected", HEADINGS, 1, None), "empty": ("accepted", [], 0, 0)}


def test_import_rows_replace_stored_amounts_whatever_the_column_order(spark):
    sheets = sheets_df(spark, [
        ("a", 0, "A", {0: HEADINGS, 1: ["2026-01-05", "asha", "10", "Travel", "taxi", "1"]}),
        ("b", 0, "A", {0: HEADINGS[::-1], 1: ["7.5", "taxi", "Travel", None, " asha", "05/01/2026"]}),
        ("c", 0, "A", {0: HEADINGS[1:], 1: ["asha", "99", "Travel", "taxi", "99"]})])
    layouts, vouchers, _ = check(sheets)
    rows = vs.import_rows_of(layouts, vouchers)
    book = ledger_df(spark, [(4, "2026-01-05", "asha", 3, "Travel", "taxi", 3)])
    merged = imp.merge_import(imp.consolidated_ledger_keys(book), imp.latest_batch_values(imp.normalize_rows(rows)),
                              imp.id_bounds(book, rows)).collect()
    assert [(r.entry_id, r.received, r.spent) for r in merged] == [(4, Decimal("0.00"), Decimal("7.50"))]


def test_cash_books_keep_texts_and_name_their_masters(spark):
    rows = {0: HEADINGS, 1: ["2026-01-05", " Asha", " ", "Tea", "", "2.345"], 2: ["2026-01-05", " Asha", " ", "Tea", "", "2.345"]}
    sheets = sheets_df(spark, [
        ("plain", 0, "Ledger", rows),
        ("listed", 0, "Master_Names", {0: ["x", "Allowed_Names"], 1: ["y", "bela"], 2: ["z"], 3: [None, "bela"]}),
        ("listed", 1, "Master_Categories", {0: ["Categories"], 1: ["Fuel"]}),
        ("listed", 2, "Transactions", rows),
        ("refused", 0, "Transactions", {0: HEADINGS, 1: ["soon", "x", None, None, None, None]})])
    _, vouchers, checked = check(sheets, "Transactions")
    entries = vs.cashbook_entries(vouchers, checked)
    assert sorted(map(tuple, entries.collect())) == [
        (file, i, d("2026-01-05"), " Asha", None, "Tea", None, Decimal("2.34")) for file in ("listed", "plain") for i in (1, 2)]
    masters = vs.cashbook_masters(sheets, checked, entries)
    defaults = vs.DEFAULT_CATEGORIES
    assert sorted(map(tuple, masters.collect())) == sorted(
        [("plain", "account", " Asha"), ("listed", "account", "bela"), ("plain", "category", "Tea")]
        + [(file, "category", c) for file in ("plain", "listed") for c in defaults])
