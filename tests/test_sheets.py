"""Header detection, names, roles and line extraction on hand-made sheet rows."""

from pettyledger.operators import sheets as sh
from pettyledger.schemas import SHEET_ROWS

PORTAL_HEADER = [
    ["GSTIN of supplier", "Invoice details", None, "Place of supply", "Tax Amount", None, None],
    [None, "Invoice number", "Invoice Date", None, "Integrated Tax", "Central Tax", "State/UT Tax"],
]
PORTAL_DATA = [["GST000000000001", "INV-1", "03/04/2026", "Goa", "100", "0", "0"]]
BOOKS = [
    ["Purchase Register", None, None, None, None, None, None],
    [None, None, None, None, None, None, None],
    ["Bill No", "Party GSTIN", "Bill Date", "IGST Amt", "CGST Amt", "SGST Amt", "Notes"],
    ["inv-1", "GST000000000001", "2026-04-03", "100", "0", "0", None],
]


def grid(spark):
    rows = [("portal/p1.xlsx", "Read me", 0, ["About this statement"])]
    rows += [("portal/p1.xlsx", "B2B", i, ["banner"] + [None] * 6) for i in range(4)]
    rows += [("portal/p1.xlsx", "B2B", 4 + i, r) for i, r in enumerate(PORTAL_HEADER)]
    rows += [("portal/p1.xlsx", "B2B", 6 + i, r) for i, r in enumerate(PORTAL_DATA)]
    rows += [("portal/p2.xlsx", "B2BA", 0, ["x"])]
    rows += [("books/b1.xlsx", "Sheet1", i, r) for i, r in enumerate(BOOKS)]
    rows += [("books/b2.xlsx", "Sheet1", 0, ["Bill Register"]),
             ("books/b2.xlsx", "Sheet1", 1, ["Sr", "Inv No", "GST No", "Due Date", "Bill Date", "Total Tax"]),
             ("books/b2.xlsx", "Sheet1", 2, ["1", "1001", "GST000000000001", "2026-05-01", "2026-04-03", "100"])]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_portal_header_names(spark):
    names = sorted((r.position, r.name, r.kept) for r in sh.portal_headers(grid(spark)).collect())
    assert [n for _, n, _ in names] == [
        "GSTIN of supplier", "Invoice details_Invoice number", "Invoice details_Invoice Date",
        "Place of supply_Invoice Date", "Tax Amount_Integrated Tax", "Tax Amount_Central Tax",
        "Tax Amount_State/UT Tax"]
    assert all(k for _, _, k in names)


def test_book_header_search_is_greedy(spark):
    headers = {r.file: r.header_row for r in sh.book_header_rows(grid(spark)).collect()}
    assert headers == {"books/b1.xlsx": 2, "books/b2.xlsx": 0}


def test_roles_and_checks(spark):
    roles = {(r.file, r.role): r.column for r in sh.roles(grid(spark)).collect()}
    assert roles[("portal/p1.xlsx", "date")] == "Invoice details_Invoice Date"
    assert roles[("books/b1.xlsx", "invoice")] == "Bill No"
    assert ("books/b1.xlsx", "notes") not in roles
    failing = {r.file: r.missing for r in sh.role_check(grid(spark)).collect()}
    assert failing == {"portal/p2.xlsx": ["B2B"], "books/b2.xlsx": ["invoice", "gstin", "date", "tax"]}


def test_records_drop_blank_columns_and_lines_reconcile(spark):
    recs = {r.file: r for r in sh.records(grid(spark)).collect() if r.file == "books/b1.xlsx"}
    assert recs["books/b1.xlsx"].names == ["Bill No", "Party GSTIN", "Bill Date", "IGST Amt", "CGST Amt", "SGST Amt"]
    out = sh.reconcile_workbooks(grid(spark)).collect()
    assert [(r.invoice_key, r.status, r.mode) for r in out] == [("INV-1", "matched", "component")]
