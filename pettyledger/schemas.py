"""Declared schemas of the stored tables; tables are never read with schema inference."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(22, 2)
TAX = T.DecimalType(20, 6)
TAX_DIFF = T.DecimalType(20, 2)

LEDGER_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("account", T.StringType()),
    T.StructField("received", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("spent", MONEY),
    T.StructField("recorded_at", T.TimestampType()),
])

LEDGER_COLUMNS = ["entry_id", "entry_date", "account", "received", "category", "description", "spent"]

ACCOUNT_MASTER = T.StructType([T.StructField("account", T.StringType())])
CATEGORY_MASTER = T.StructType([T.StructField("category", T.StringType())])

IMPORT_ROWS = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("upload_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("spent_text", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

EDIT_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("edited_by", T.StringType()),
    T.StructField("view_ids", T.ArrayType(T.LongType())),
])

EDIT_ROWS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("account", T.StringType()),
    T.StructField("received", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("spent", MONEY),
])

BOOK_LINES = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("voucher_no", T.StringType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("gstin", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("taxable_value", T.StringType()),
    T.StructField("igst", T.StringType()),
    T.StructField("cgst", T.StringType()),
    T.StructField("sgst", T.StringType()),
    T.StructField("total_tax", T.StringType()),
    T.StructField("narration", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

PORTAL_LINES = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("statement_file", T.StringType()),
    T.StructField("return_period", T.StringType()),
    T.StructField("gstin", T.StringType()),
    T.StructField("trade_name", T.StringType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("invoice_type", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("invoice_value", T.StringType()),
    T.StructField("place_of_supply", T.StringType()),
    T.StructField("reverse_charge", T.StringType()),
    T.StructField("taxable_value", T.StringType()),
    T.StructField("igst", T.StringType()),
    T.StructField("cgst", T.StringType()),
    T.StructField("sgst", T.StringType()),
    T.StructField("cess", T.StringType()),
    T.StructField("itc_available", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

UPLOADED_SHEETS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("uploaded_at", T.TimestampType()),
])

REGISTER_LAYOUTS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("header_row", T.IntegerType()),
    *[T.StructField(f"{role}_column", T.StringType())
      for role in ("invoice", "gstin", "date", "igst", "cgst", "sgst", "total")],
])

BUDGETS = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("amount", MONEY),
])

VOUCHER_APPROVALS = T.StructType([
    T.StructField("approval_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("approved_by", T.StringType()),
    T.StructField("approved_at", T.TimestampType()),
])

TABLES = {
    "ledger_entries": LEDGER_ENTRIES,
    "account_master": ACCOUNT_MASTER,
    "category_master": CATEGORY_MASTER,
    "import_rows": IMPORT_ROWS,
    "edit_sessions": EDIT_SESSIONS,
    "edit_rows": EDIT_ROWS,
    "book_lines": BOOK_LINES,
    "portal_lines": PORTAL_LINES,
    "sheet_rows": SHEET_ROWS,
    "uploaded_sheets": UPLOADED_SHEETS,
    "register_layouts": REGISTER_LAYOUTS,
    "budgets": BUDGETS,
    "voucher_approvals": VOUCHER_APPROVALS,
}
