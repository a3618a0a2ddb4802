"""Spreadsheet layouts: header detection, column naming, role binding and invoice lines.

Input is one row per sheet row, ``(file, sheet, row_idx, cells)``, as decoded from workbooks.
Purchase registers (files under ``books/`` or ``registers/``) carry optional title rows, one header row found by
keyword, data and a total row. Portal statements (files under ``portal/``) carry a ``B2B``
sheet with banner rows 0-3, a two-row merged header in rows 4-5 and data from row 6.

Layouts are computed per file as data (a few small arrays per workbook), then joined to the
data rows, so one job reads workbooks of many different layouts. Data rows are never gathered
per file: every per-row step is a narrow projection, and per-file facts (header row, kept
columns) come from partial-then-final aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.headers import fill_right, merged_header_names, number_repeats, padded
from pettyledger.functions.text import clean_text, contains_any
from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec

BOOKS_PREFIX = "books/"
BRANCH_PREFIX = "registers/"
PORTAL_PREFIX = "portal/"
PORTAL_SHEET = "B2B"
PORTAL_HEADER_ROWS = (4, 5)
PORTAL_FIRST_DATA_ROW = 6

# Cell words that mark a register's header row.
HEADER_MARKERS = ["GSTIN", "INVOICE", "BILL", "VOUCHER"]

# Column-name keywords per role: purchase registers.
BOOK_ROLES = {
    "invoice": ["INVOICE NO", "INV NO", "BILL NO", "VOUCHER NO", "DOC NO", "INVOICE NUMBER"],
    "gstin": ["GSTIN", "GST NO", "SUPPLIER GST", "PARTY GST", "GST REG"],
    "date": ["INVOICE DATE", "INV DATE", "BILL DATE", "DOC DATE", "DATE"],
    "igst": ["IGST AMT", "INTEGRATED TAX", "IGST AMOUNT", "IGST"],
    "cgst": ["CGST AMT", "CENTRAL TAX", "CGST AMOUNT", "CGST"],
    "sgst": ["SGST AMT", "STATE TAX", "SGST AMOUNT", "SGST", "UTGST", "STATE/UT"],
    "total": ["TAX AMOUNT", "TOTAL TAX", "ITC AVAILABLE", "TAX VALUE"],
}
# Column-name keywords per role: portal statements.
PORTAL_ROLES = {
    "invoice": ["INVOICE NUMBER", "INV NO"],
    "gstin": ["GSTIN OF SUPPLIER", "GSTIN"],
    "date": ["INVOICE DATE", "INV DATE"],
    "igst": ["INTEGRATED TAX"],
    "cgst": ["CENTRAL TAX"],
    "sgst": ["STATE/UT TAX", "STATE TAX", "SGST"],
}
ROLE_ORDER = ["invoice", "gstin", "date", "igst", "cgst", "sgst", "total"]


def side_of(file: Column) -> Column:
    is_register = file.startswith(BOOKS_PREFIX) | file.startswith(BRANCH_PREFIX)
    return F.when(is_register, F.lit(inv.BOOKS)).when(file.startswith(PORTAL_PREFIX), F.lit(inv.PORTAL))


def _is_header() -> Column:
    return F.exists("cells", lambda c: contains_any(c, HEADER_MARKERS))


def book_header_rows(rows: DataFrame) -> DataFrame:
    """Per register: the first row with a cell containing a header marker, else row 0."""
    first = F.min(F.when(_is_header(), F.col("row_idx")))
    return (rows.where(side_of(F.col("file")) == inv.BOOKS).groupBy("file")
            .agg(F.coalesce(first, F.lit(0)).cast("int").alias("header_row")))


def portal_headers(rows: DataFrame) -> DataFrame:
    """One row per column of each eligible portal statement: its unique name and whether any
    data row fills it."""
    statements = analyse_workbooks(rows).where((F.col("side") == inv.PORTAL) & F.col("eligible"))
    return (statements.select("file", "kept", F.posexplode("columns").alias("position", "name"))
            .select("file", "position", "name", F.array_contains("kept", F.col("position")).alias("kept")))


def _workbooks(rows: DataFrame, stated: DataFrame | None) -> DataFrame:
    """One row per workbook: side, header row, width, and whether it has a B2B sheet and a header."""
    b2b = F.col("sheet") == PORTAL_SHEET
    side = side_of(F.col("file"))
    found = rows.where(side.isNotNull()).groupBy("file", side.alias("side")).agg(
        F.min(F.when(_is_header(), F.col("row_idx"))).alias("marked_row"),
        F.max(F.when((side == inv.BOOKS) | b2b, F.size("cells"))).alias("width"),
        F.max(F.when(b2b, F.col("row_idx"))).alias("last_row"))
    if stated is None:
        found = found.withColumn("stated_row", F.lit(None).cast("int"))
    else:
        found = found.join(stated.select("file", F.col("header_row").alias("stated_row")), "file", "left")
    is_books = F.col("side") == inv.BOOKS
    return found.select(
        "file", "side", F.col("last_row").isNotNull().alias("has_b2b"), F.coalesce("width", F.lit(0)).alias("width"),
        F.when(is_books, F.coalesce("stated_row", "marked_row", F.lit(0))).alias("header_row"),
        (is_books | F.coalesce(F.col("last_row") >= PORTAL_HEADER_ROWS[1], F.lit(False))).alias("eligible"))


def _is_data() -> Column:
    """Whether a sheet row joined to its workbook lies below the header."""
    return F.col("eligible") & F.when(F.col("side") == inv.BOOKS, F.col("row_idx") > F.col("header_row")).otherwise(
        (F.col("sheet") == PORTAL_SHEET) & (F.col("row_idx") >= PORTAL_FIRST_DATA_ROW))


def _with_column_names(layout: DataFrame) -> DataFrame:
    """Add the unique names of all columns. A register's are its header cells, a blank one named
    'Unnamed: k' and repeats numbered '.1', '.2'; a statement's merge its two header rows.

    Each step has its own projection, as later ones look at the whole array once per element.
    """
    def filled(c: str) -> Column:
        return F.transform(fill_right(F.col(c)), lambda x: F.coalesce(clean_text(x), F.lit("")))
    is_books = F.col("side") == inv.BOOKS
    named = F.transform("top", lambda x, i: F.coalesce(x, F.concat(F.lit("Unnamed: "), i.cast("string"))))
    names = F.when(is_books, named).otherwise(merged_header_names(F.col("filled_top"), F.col("filled_bottom")))
    return (layout.withColumns({c: padded(F.col(c), F.col("width")) for c in ("top", "bottom")})
            .withColumns({f"filled_{c}": F.when(~is_books, filled(c)) for c in ("top", "bottom")})
            .withColumn("columns", F.when(F.col("eligible"), names).otherwise(F.array().cast("array<string>")))
            .withColumn("columns", number_repeats(F.col("columns"), F.when(is_books, ".").otherwise("_"))))


def _first_name(test: Callable[[Column], Column]) -> Column:
    """Position of the leftmost kept column whose name passes the test, or null."""
    place = F.array_position(F.transform("names", test), F.lit(True))
    return F.when(place > 0, (place - 1).cast("int"))


def _role_position(role: str, with_stated: bool) -> Column:
    found = F.when(F.col("side") == inv.BOOKS, _first_name(lambda n: contains_any(clean_text(n), BOOK_ROLES[role])))
    if role in PORTAL_ROLES:
        found = found.otherwise(_first_name(lambda n: contains_any(clean_text(n), PORTAL_ROLES[role])))
    if not with_stated:
        return found
    heading = F.col(f"{role}_column")
    same = _first_name(lambda n: F.upper(clean_text(n)) == F.upper(clean_text(heading)))
    return F.when(heading.isNotNull(), same).otherwise(found)


def analyse_workbooks(rows: DataFrame, stated: DataFrame | None = None) -> DataFrame:
    """One row per workbook describing its layout, computed once and checkpointed.

    Columns: file, side, header_row, eligible (a header was found: every register, and portal
    statements with a B2B sheet of six rows or more), columns (names of all columns), kept
    (positions of columns holding data), names (their names), ``<role>_pos`` for each role
    (position among kept columns, or null) and missing (what prevents reconciliation; empty when
    the workbook is usable). The table has one row per workbook, so checkpointing it is cheap and
    every later step joins a small table instead of re-deriving layouts.

    ``stated`` holds what users know about a workbook (file, header_row, ``<role>_column``) and
    goes before detection. A stated heading that the workbook lacks leaves the role without a
    column; a null leaves detection as it is.
    """
    books = _workbooks(rows, stated)
    placed = rows.join(books, "file")
    top_row = F.when(F.col("side") == inv.BOOKS, F.col("header_row")).otherwise(F.lit(PORTAL_HEADER_ROWS[0]))
    on_sheet = (F.col("side") == inv.BOOKS) | (F.col("sheet") == PORTAL_SHEET)
    is_top = F.col("row_idx") == top_row
    is_bottom = (F.col("side") == inv.PORTAL) & (F.col("row_idx") == PORTAL_HEADER_ROWS[1])
    headers = (placed.where(on_sheet & (is_top | is_bottom)).groupBy("file")
               .agg(F.max(F.when(is_top, F.col("cells"))).alias("top"),
                    F.max(F.when(is_bottom, F.col("cells"))).alias("bottom")))
    kept = (placed.where(_is_data()).select("file", F.posexplode("cells").alias("pos", "cell"))
            .where(F.col("cell").isNotNull()).groupBy("file", "pos").agg(F.lit(True).alias("filled"))
            .groupBy("file").agg(F.array_sort(F.collect_list("pos")).alias("kept")))
    layout = (_with_column_names(books.join(headers, "file", "left")).join(kept, "file", "left")
              .withColumn("kept", F.coalesce("kept", F.array().cast("array<int>")))
              .withColumn("names", F.transform("kept", lambda p: F.get(F.col("columns"), p))))
    if stated is not None:
        layout = layout.join(stated.select("file", *[f"{r}_column" for r in ROLE_ORDER]), "file", "left")
    layout = layout.withColumns({f"{r}_pos": _role_position(r, stated is not None) for r in ROLE_ORDER})
    lacks = {r: F.col(f"{r}_pos").isNull() for r in ROLE_ORDER}
    no_tax = (F.col("side") == inv.BOOKS) & lacks["igst"] & lacks["cgst"] & lacks["total"]
    missing = F.when((F.col("side") == inv.PORTAL) & ~F.col("has_b2b"), F.array(F.lit("B2B"))).otherwise(
        F.array_compact(F.array(*[F.when(lacks[r], F.lit(r)) for r in ["invoice", "gstin", "date"]],
                                F.when(no_tax, F.lit("tax")))))
    return layout.select("file", "side", "header_row", "eligible", "columns", "kept", "names",
                         *[f"{r}_pos" for r in ROLE_ORDER], missing.alias("missing")).checkpoint(eager=True)


def records(rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Each workbook's non-blank data rows under its kept column names."""
    layout = analyse_workbooks(rows) if layout is None else layout
    picked = F.transform("kept", lambda p: F.get(F.col("cells"), p))
    return (rows.join(layout.select("file", "side", "header_row", "eligible", "kept", "names"), "file")
            .where(_is_data()).select("file", "row_idx", "names", picked.alias("cells"))
            .where(F.exists("cells", lambda c: c.isNotNull())))


def roles(rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Per workbook and role: the leftmost kept column whose trimmed upper-case name contains a
    keyword of the role, and its position among the kept columns (null when none matches, as in
    workbooks without a header)."""
    layout = analyse_workbooks(rows) if layout is None else layout
    per_role = []
    for side, table in ((inv.BOOKS, BOOK_ROLES), (inv.PORTAL, PORTAL_ROLES)):
        for role in table:
            pos = F.col(f"{role}_pos")
            per_role.append(layout.where(F.col("side") == side).select(
                "file", F.lit(role).alias("role"), F.get(F.col("names"), pos).alias("column"),
                pos.alias("position")))
    out = per_role[0]
    for part in per_role[1:]:
        out = out.unionByName(part)
    return out


def role_check(rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Workbooks that cannot be reconciled, with what they lack, in a fixed order."""
    layout = analyse_workbooks(rows) if layout is None else layout
    return layout.where(F.size("missing") > 0).select("file", "missing")


def _line_texts(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Raw role cells of every data row of the workbooks that pass the role check."""
    usable = layout.where(F.size("missing") == 0)
    recs = records(rows, layout).join(usable.select("file", "side", *[f"{r}_pos" for r in ROLE_ORDER]), "file")

    def cell(role: str) -> Column:
        return F.when(F.col(f"{role}_pos").isNotNull(), F.get(F.col("cells"), F.col(f"{role}_pos")))
    is_books = F.col("side") == inv.BOOKS
    return recs.select(
        "side", "file", "row_idx",
        cell("invoice").alias("invoice_no"), cell("gstin").alias("gstin"), cell("date").alias("invoice_date"),
        cell("igst").alias("igst"), cell("cgst").alias("cgst"), cell("sgst").alias("sgst"),
        cell("total").alias("total_tax"),
        (is_books & F.col("total_pos").isNotNull()).alias("has_total"),
        (is_books & F.col("total_pos").isNotNull() & F.col("igst_pos").isNull()
         & F.col("cgst_pos").isNull()).alias("total_only"))


_CARRY = ("file", "row_idx", "has_total", "total_only")


def _typed_sheet_lines(rows: DataFrame, layout: DataFrame, ordered: bool) -> tuple[DataFrame, DataFrame]:
    """Typed (books, portal) lines of valid workbooks, normalised like stored line tables.

    With ``ordered``, ``row_ord`` is the pair (file, row_idx), which orders lines by file name,
    then row, wherever a first line is picked.
    """
    texts = _line_texts(rows, layout)
    if ordered:
        texts = texts.withColumn("row_ord", F.struct("file", "row_idx"))
    else:
        texts = texts.withColumn("row_ord", F.lit(0).cast("long"))
    books = inv.typed_lines(texts.where(F.col("side") == inv.BOOKS), inv.BOOKS, "total_tax", _CARRY)
    portal = inv.typed_lines(texts.where(F.col("side") == inv.PORTAL), inv.PORTAL, "total_tax", _CARRY)
    books = books.withColumn("total_tax", F.when(F.col("has_total"), F.col("total_tax")))
    portal = portal.withColumn("total_tax", F.lit(None).cast(inv.TAX))
    return books, portal


def invoice_lines(rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """One normalised invoice line per data row of every workbook that passes ``role_check``."""
    layout = analyse_workbooks(rows) if layout is None else layout
    books, portal = _typed_sheet_lines(rows, layout, ordered=False)
    return books.unionByName(portal).select(
        "side", "file", "row_idx", "invoice_key", "gstin_key",
        inv.date_text_of(F.col("date_val"), F.col("date_kind"), F.col("raw_date")).alias("date_text"),
        "igst", "cgst", "sgst", "total_tax", "total_only")


WORKBOOK_RECON_COLUMNS = rec.RECON_COLUMNS + ["mode", "book_total", "portal_total", "diff_total"]


def _reconcile_by_mode(books: DataFrame, portal: DataFrame, tolerance: float, how: str) -> DataFrame:
    """Compare consolidated invoices by total where a total-only register holds a line of theirs,
    and by component elsewhere."""
    books = books.withColumn("total_tax", F.when(F.col("total_only"), F.col("total_tax"))
                             .otherwise(F.col("igst") + F.col("cgst") + F.col("sgst")))
    flag = {"total_flag": F.max(F.col("total_only").cast("int"))}
    books_c = inv.consolidate(books, inv.BOOKS, flag)
    portal_c = inv.consolidate(portal, inv.PORTAL, {"total_flag": F.max(F.lit(0))})
    joined = rec.outer_pairs(books_c, portal_c, ["igst", "cgst", "sgst", "total", "total_flag"], how)
    paired = F.col("_paired")
    by_total = F.coalesce(F.col("book_total_flag"), F.lit(0)) == 1
    joined = joined.withColumn("mode", F.when(by_total, F.lit("total")).otherwise(F.lit("component")))
    comp = paired & ~by_total
    tot = paired & by_total
    joined = joined.withColumns({
        **{f"diff_{a}": F.when(comp, rec.rounded_diff(F.col(f"book_{a}"), F.col(f"portal_{a}")))
           for a in ["igst", "cgst", "sgst"]},
        "diff_total": F.when(tot, rec.rounded_diff(F.col("book_total"), F.col("portal_total"))),
    })
    date_ok = rec.dates_agree(F.col("book_date"), F.col("portal_date"))
    tax_ok = F.when(by_total, rec.within_tolerance(F.col("diff_total"), tolerance)).otherwise(
        rec.within_tolerance(F.col("diff_igst"), tolerance) & rec.within_tolerance(F.col("diff_cgst"), tolerance)
        & rec.within_tolerance(F.col("diff_sgst"), tolerance))
    return joined.withColumns({
        "status": rec.status_of(paired, tax_ok & date_ok),
        "book_total": F.when(by_total, F.col("book_total")),
        "portal_total": F.when(tot, F.col("portal_total")),
    }).select(*WORKBOOK_RECON_COLUMNS)


def reconcile_workbooks(rows: DataFrame, tolerance: float = rec.TOLERANCE,
                        layout: DataFrame | None = None) -> DataFrame:
    """Reconcile registers and portal statements read from workbooks of mixed layouts.

    Lines are ordered by file, then row, for the first-line date. A key with any line from a
    total-only register is compared by total (``mode`` 'total'): the register's total column for
    total-only lines plus the components of its other lines, against the portal's component sum.
    Other keys are compared component by component (``mode`` 'component').
    """
    layout = analyse_workbooks(rows) if layout is None else layout
    books, portal = _typed_sheet_lines(rows, layout, ordered=True)
    return _reconcile_by_mode(books, portal, tolerance, "full_outer")


def reconcile_registers(rows: DataFrame, layout: DataFrame, portal_lines: DataFrame,
                        tolerance: float = rec.TOLERANCE) -> DataFrame:
    """Reconcile registers read from workbooks with the stored portal lines.

    A branch's register covers only its own purchases, so portal invoices it lacks give no row.
    """
    books, _ = _typed_sheet_lines(rows, layout, ordered=True)
    return _reconcile_by_mode(books, inv.typed_portal_lines(portal_lines), tolerance, "left")
