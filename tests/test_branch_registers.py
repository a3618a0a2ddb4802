"""Branch registers with stated layouts, and counterparts of mistyped invoices; all rows are made up for these tests."""

from decimal import Decimal

from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.operators import sheets as sh
from pettyledger.schemas import BOOK_LINES, PORTAL_LINES, REGISTER_LAYOUTS, SHEET_ROWS

PLAIN = ["Invoice No", "GSTIN", "Invoice Date", "IGST", "CGST", "SGST"]


def lines_df(spark, schema, rows):
    """rows: (row_ord, invoice_no, gstin, invoice_date, igst)."""
    names = ("row_ord", "invoice_no", "gstin", "invoice_date", "igst")
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(f.name) for f in schema) for row in rows], schema)


def registers(spark):
    files = {
        "registers/titled": [["Bill Register"], PLAIN, ["a-1", "G1", "2026-04-03", "10", None, None]],
        "registers/odd": [["Goods"], ["Ref", "Tax ID", "Dated", "Tax", " ref "], ["a-2", "G1", "03/04/2026", "7.5", "x"]],
        "registers/plain": [PLAIN, ["a-3", "G1", "2026-04-03", "10", None, None]],
        "registers/wrong": [PLAIN, ["a-4", "G1", "2026-04-03", "10", None, None]]}
    return spark.createDataFrame([(f, "Sheet1", i, cells) for f, rows in files.items() for i, cells in enumerate(rows)], SHEET_ROWS)


def test_stated_layouts_go_before_detection(spark):
    rows = registers(spark)
    assert {r.file for r in sh.role_check(rows).collect()} == {"registers/titled", "registers/odd"}
    stated = spark.createDataFrame([
        ("registers/titled", 1, *[None] * 7),
        ("registers/odd", 1, "REF", "tax id ", "Dated", None, None, None, "Tax"),
        ("registers/plain", 0, *PLAIN, None),
        ("registers/wrong", None, "Number", *[None] * 6)], REGISTER_LAYOUTS)
    layout = sh.analyse_workbooks(rows, stated)
    assert [(r.file, r.missing) for r in sh.role_check(rows, layout).collect()] == [("registers/wrong", ["invoice"])]
    portal = lines_df(spark, PORTAL_LINES, [
        (1, "A-1", "g1", "03-04-2026", "10.5"), (2, "A-2", "G1", "03-04-2026", "9"), (3, "A-9", "G1", "03-04-2026", "9")])
    found = {r.invoice_key: (r.status, r.mode, r.book_total, r.diff_igst, r.diff_total)
             for r in sh.reconcile_registers(rows, layout, portal).collect()}
    assert found == {
        "A-1": ("matched", "component", None, Decimal("-0.50"), None),
        "A-2": ("mismatched", "total", Decimal("7.5"), None, Decimal("-1.50")),
        "A-3": ("missing_in_portal", "component", None, None, None)}


def test_total_stays_where_the_portal_lacks_the_invoice(spark):
    rows = spark.createDataFrame([
        ("books/a", "S", 0, ["Bill No", "GSTIN", "Bill Date", "Total Tax"]), ("books/a", "S", 1, ["1", "G", "2026-04-03", "5"])], SHEET_ROWS)
    row = sh.reconcile_workbooks(rows).first()
    assert (row.status, row.mode, row.book_total, row.portal_total) == ("missing_in_portal", "total", Decimal(5), None)


def test_counterparts_share_one_part_the_date_and_the_taxes(spark):
    day = "03-04-2026"
    books = [(1, "A1", "G1", day, "10"), (2, None, "G2", day, "3.99"), (3, "B", "G3", day, "8"), (4, "C", "G4", day, "8"),
             (5, "D", "G5", day, "8"), (6, "E", "G6", None, "8"), (7, None, None, day, "8"), (8, "F", "G7", day, "8")]
    portal = [(11, "A1", "G1X", day, "11"), (12, "Z", "G2", day, "4.99"), (13, "BB", "G3", day, "8"), (14, "BC", "G3", day, "7"),
              (15, "C", "G4", day, "80"), (16, "DD", "G5", day, "9.01"), (17, "EE", "G6", None, "8"), (18, "FF", "G7", "04-04-2026", "8")]
    b, p = inv.typed_book_lines(lines_df(spark, BOOK_LINES, books)), inv.typed_portal_lines(lines_df(spark, PORTAL_LINES, portal))
    found = sorted((r.book_row_ord, r.portal_row_ord, r.shared, r.sole) for r in rec.suggest_matches(b, p).collect())
    assert found == [(1, 11, "invoice", True), (2, 12, "gstin", True), (3, 13, "gstin", False), (3, 14, "gstin", False)]
