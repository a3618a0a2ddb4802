"""XLSX decoding and the folder-to-reconciliation job, on workbooks assembled here with zipfile."""

import os
import zipfile

from pettyledger.plans.workbooks import reconcile_workbook_folder
from pettyledger.plans.voucher_workbooks import run_cashbook_load, run_workbook_import
from pettyledger.schemas import LEDGER_ENTRIES
from pettyledger.sources.workbooks import decode_workbook, read_uploads, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path, sheets, shared, date1904=False):
    """sheets: {name: sheet_xml_rows}; shared: shared-string table."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("_rels/.rels", f'<Relationships xmlns="{RELS}"><Relationship Id="rId1" Target="xl/workbook.xml" Type="x"/></Relationships>')
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOC_RELS}">{pr}<sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="ws" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{RELS}">{rels}</Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                                     '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, rows in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')


def s(ref, idx):
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def n(ref, value, style=None):
    st = f' s="{style}"' if style else ""
    return f'<c r="{ref}"{st}><v>{value}</v></c>'


def make_folder(folder):
    shared = ["Bill No", "Party GSTIN", "Bill Date", "IGST Amt", "GST000000000001", "Purchase Register"]
    books = (f'<row r="1">{s("A1", 5)}</row>'
             f'<row r="3">{s("A3", 0)}{s("B3", 1)}{s("C3", 2)}{s("D3", 3)}</row>'
             f'<row r="4">{n("A4", 1001)}{s("B4", 4)}{n("C4", 46115, 1)}'
             f'<c r="D4"><f>50+50</f><v>100</v></c></row>')
    write_xlsx(os.path.join(folder, "books", "register.xlsx"), {"Sheet1": books}, shared)
    shared = ["GSTIN of supplier", "Invoice details", "Invoice number", "Invoice Date", "Tax Amount",
              "Integrated Tax", "GST000000000001", "03-04-2026", "banner"]
    portal = (f'<row r="1">{s("A1", 8)}</row>'
              f'<row r="5">{s("A5", 0)}{s("B5", 1)}{s("D5", 4)}</row>'
              f'<row r="6">{s("B6", 2)}{s("C6", 3)}{s("D6", 5)}</row>'
              f'<row r="7">{s("A7", 6)}<c r="B7" t="inlineStr"><is><t>1001</t></is></c>{s("C7", 7)}{n("D7", "100.00")}</row>')
    write_xlsx(os.path.join(folder, "portal", "statement.xlsx"), {"Read me": '<row r="1">' + s("A1", 8) + "</row>",
                                                                  "B2B": portal}, shared)


def test_decoder_keeps_row_numbers_dates_and_formula_values(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "in")
    make_folder(folder)
    rows = {(r.file, r.sheet, r.row_idx): r.cells for r in read_workbooks(spark, folder).collect()}
    assert rows[("books/register.xlsx", "Sheet1", 0)] == ["Purchase Register", None, None, None]
    assert ("books/register.xlsx", "Sheet1", 1) not in rows
    assert rows[("books/register.xlsx", "Sheet1", 3)] == ["1001", "GST000000000001", "2026-04-03", "100"]
    assert rows[("portal/statement.xlsx", "B2B", 6)] == ["GST000000000001", "1001", "03-04-2026", "100.00"]
    assert ("portal/statement.xlsx", "Read me", 0) in rows


def test_folder_job_reconciles_the_workbooks(spark, tmp_path):
    folder = os.path.join(str(tmp_path), "in")
    make_folder(folder)
    out = reconcile_workbook_folder(spark, folder, os.path.join(str(tmp_path), "out")).collect()
    assert [(r.invoice_key, r.gstin_key, r.status, r.mode) for r in out] == [
        ("1001", "GST000000000001", "matched", "component")]


def test_a_corrupt_workbook_is_named_in_the_error(spark, tmp_path):
    import pytest
    folder = os.path.join(str(tmp_path), "in")
    make_folder(folder)
    with open(os.path.join(folder, "books", "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive")  # made-up corrupt file for the test
    with pytest.raises(Exception, match="cannot decode workbook books/broken.xlsx"):
        read_workbooks(spark, folder).collect()


def test_the_folder_job_reports_a_corrupt_workbook_and_goes_on(spark, tmp_path):
    folder, out = os.path.join(str(tmp_path), "in"), os.path.join(str(tmp_path), "out")
    make_folder(folder)
    with open(os.path.join(folder, "books", "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive")  # made-up corrupt file for the test
    assert [r.status for r in reconcile_workbook_folder(spark, folder, out).collect()] == ["matched"]
    failing = spark.read.parquet(os.path.join(out, "failing_workbooks")).collect()
    assert [(r.file, r.missing) for r in failing] == [("books/broken.xlsx", ["workbook"])]


HEADINGS = ["Date", "Name", "Imprest Received (₹)", "Expense Category", "Description", "Amount Spent (₹)"]


def text_row(number, texts):
    cells = "".join(f'<c r="{chr(65 + i)}{number}" t="inlineStr"><is><t>{t}</t></is></c>' for i, t in enumerate(texts) if t is not None)
    return f'<row r="{number}">{cells}</row>'


def voucher_sheet(*vouchers, headings=HEADINGS):
    return text_row(1, headings) + "".join(
        f'<row r="{i}">{n(f"A{i}", day, 1)}' + text_row(i, [None, *texts]).split(">", 1)[1] for i, (day, *texts) in enumerate(vouchers, 2))


def test_a_number_far_from_any_date_keeps_its_text(spark, tmp_path):
    write_xlsx(str(tmp_path / "a.xlsx"), {"S": f'<row r="1">{n("A1", 9999999999, 1)}{n("B1", 45000, 1)}</row>'}, [])
    assert [r.cells for r in read_workbooks(spark, str(tmp_path)).collect()] == [["9999999999", "2023-03-15"]]


def test_large_sheets_are_read_without_holding_them(tmp_path):
    import tracemalloc
    write_xlsx(str(tmp_path / "big.xlsx"), {"S": "".join(text_row(i, ["x" * 40, f"{i}"]) for i in range(1, 60_001))}, [])
    content = (tmp_path / "big.xlsx").read_bytes()
    tracemalloc.start()
    assert sum(1 for _ in decode_workbook(content)) == 60_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3_000_000


def test_a_folder_of_workbooks_is_imported_and_bad_files_are_named(spark, tmp_path):
    folder, tables = str(tmp_path / "in"), str(tmp_path / "tables")
    spark.createDataFrame([], LEDGER_ENTRIES).write.parquet(f"{tables}/ledger_entries.parquet")
    write_xlsx(f"{folder}/good.xlsx", {"Vouchers": voucher_sheet((45000, "Ann", "5.00", "Travel", "bus", ""), (45001, "Ben", "", "Food", "", "2.5")),
                                       "Notes": text_row(1, ["anything"])}, [])
    write_xlsx(f"{folder}/short.xlsx", {"S": voucher_sheet((45000, "Ann", "5", "Travel"), headings=HEADINGS[:4])}, [])
    with open(f"{folder}/broken.xlsx", "wb") as fh:
        fh.write(b"not a zip archive")  # made-up corrupt file for the test
    merged = run_workbook_import(spark, tables, str(tmp_path / "out"), folder).collect()
    assert sorted((str(r.entry_date), r.account, float(r.received), float(r.spent)) for r in merged) == [
        ("2023-03-15", "Ann", 5, 0), ("2023-03-16", "Ben", 0, 2.5)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_workbooks")).collect()
    assert sorted((r.file, r.missing) for r in rejected) == [("broken.xlsx", ["workbook"]), ("short.xlsx", HEADINGS[4:])]
    assert {(r.sheet_no, r.sheet) for r in read_uploads(spark, folder).where("file = 'good.xlsx'").collect()} == {(0, "Vouchers"), (1, "Notes")}


def test_cash_books_are_loaded_from_workbook_files(spark, tmp_path):
    folder = str(tmp_path / "in")
    write_xlsx(f"{folder}/north.xlsx", {"Master_Names": text_row(1, ["Allowed_Names"]) + text_row(2, ["Eve"]),
                                        "Transactions": voucher_sheet((45000, "Ann", "5", "Travel", "bus", ""))}, [])
    entries, masters = run_cashbook_load(spark, str(tmp_path), str(tmp_path / "out"), folder)
    assert [(r.account, float(r.received)) for r in entries.collect()] == [("Ann", 5)]
    assert {r.value for r in masters.where("dimension = 'account'").collect()} == {"Eve"}
