"""Jobs over decoded spreadsheet rows (``sheet_rows``): layouts, roles, lines and reconciliation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.functions.text import WHITESPACE_CHARS
from pettyledger.operators import sheets as sh
from pettyledger.plans.reconciliation import write_reconciliation
from pettyledger.session import new_output_dir
from pettyledger.sources.tables import read_table, write_new
from pettyledger.sources.workbooks import read_workbooks


def sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_rows")


def book_sheet_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.book_header_rows(sheet_rows(spark, base_dir))


def portal_sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.portal_headers(sheet_rows(spark, base_dir))


def sheet_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.records(sheet_rows(spark, base_dir))


def sheet_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.roles(sheet_rows(spark, base_dir)).select("file", "role", "column", "position")


def sheet_role_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.role_check(sheet_rows(spark, base_dir))


def sheet_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sh.invoice_lines(sheet_rows(spark, base_dir))


def run_workbook_reconciliation(rows: DataFrame, out_dir: str, unreadable: DataFrame | None = None) -> DataFrame:
    """Reconcile decoded workbook rows; writes the failing workbooks and the per-invoice result
    (partitioned by status) under ``out_dir`` and returns the stored result. Files named in
    ``unreadable`` are listed among the failing workbooks as lacking 'workbook'."""
    spark = rows.sparkSession
    layout = sh.analyse_workbooks(rows)
    failing = sh.role_check(rows, layout)
    if unreadable is not None:
        failing = failing.unionByName(unreadable.select("file", F.array(F.lit("workbook")).alias("missing")))
    write_new(failing, os.path.join(out_dir, "failing_workbooks"))
    path = os.path.join(out_dir, "invoices")
    write_new(sh.reconcile_workbooks(rows, layout=layout), path, partition_by=["status"])
    return spark.read.parquet(path).select(*sh.WORKBOOK_RECON_COLUMNS)


def reconcile_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_workbook_reconciliation(sheet_rows(spark, base_dir),
                                       new_output_dir(spark, "reconcile_workbooks"))


def run_register_reconciliation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Reconcile uploaded branch registers, read by the layouts that users stated for them, with
    the portal. Writes the failing registers with what they lack, the invoices and the number of
    invoices per status under ``out_dir``, and returns the stored invoices."""
    rows = read_table(spark, base_dir, "uploaded_sheets").where(F.col("file").startswith(sh.BRANCH_PREFIX))
    layout = sh.analyse_workbooks(rows, read_table(spark, base_dir, "register_layouts"))
    write_new(sh.role_check(rows, layout), os.path.join(out_dir, "failing_registers"))
    result = sh.reconcile_registers(rows, layout, read_table(spark, base_dir, "portal_lines"))
    return write_reconciliation(result, out_dir)[0]


def reconcile_branch_registers(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_register_reconciliation(spark, base_dir, new_output_dir(spark, "branch_registers"))


def reconcile_workbook_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Whole job from a folder of XLSX files (``books/…`` registers, ``portal/…`` statements):
    decode every workbook once on the executors, detect layouts and reconcile every invoice.
    Unreadable files are reported and left out."""
    decoded = read_workbooks(spark, folder, mark_unreadable=True)
    stored = spark.read.parquet(write_new(decoded, os.path.join(out_dir, "sheet_rows")))
    unreadable = stored.where(F.col("row_idx").isNull()).select("file")
    return run_workbook_reconciliation(stored.join(unreadable, "file", "left_anti"), out_dir, unreadable)


# Plain-SQL statements (DuckDB dialect, ``sheet_rows`` registered as a view).

DISTINCT_SHEET_ROWS_SQL = "SELECT DISTINCT file, sheet, row_idx, cells FROM sheet_rows"

BOOK_HEADER_ROWS_SQL = """
WITH r AS (SELECT DISTINCT file, row_idx, cells FROM sheet_rows WHERE starts_with(file, 'books/'))
SELECT file, CAST(coalesce(min(row_idx) FILTER (WHERE len(list_filter(cells, lambda c:
         c IS NOT NULL AND (contains(upper(c), 'GSTIN') OR contains(upper(c), 'INVOICE')
                            OR contains(upper(c), 'BILL') OR contains(upper(c), 'VOUCHER')))) > 0), 0) AS INTEGER)
       AS header_row
FROM r GROUP BY file
"""

PORTAL_HEADERS_SQL = """
WITH r AS (SELECT DISTINCT file, sheet, row_idx, cells FROM sheet_rows
           WHERE starts_with(file, 'portal/') AND sheet = 'B2B'),
stats AS (SELECT file, max(row_idx) AS last_row, max(len(cells)) AS width FROM r GROUP BY file HAVING max(row_idx) >= 5),
hdr AS (
  SELECT s.file, s.width,
         (SELECT cells FROM r WHERE r.file = s.file AND row_idx = 4) AS t,
         (SELECT cells FROM r WHERE r.file = s.file AND row_idx = 5) AS b
  FROM stats s
), filled AS (
  SELECT file, width,
         list_transform(range(1, width + 1), lambda i:
           coalesce(trim(list_filter(list_slice(coalesce(t, []), 1, i), lambda x: x IS NOT NULL)[-1], '@WS'), '')) AS t,
         list_transform(range(1, width + 1), lambda i:
           coalesce(trim(list_filter(list_slice(coalesce(b, []), 1, i), lambda x: x IS NOT NULL)[-1], '@WS'), '')) AS b
  FROM hdr
), named AS (
  SELECT file, width, list_transform(range(1, width + 1), lambda i: trim(replace(
    CASE WHEN t[i] = b[i] OR b[i] = '' OR contains(b[i], 'Unnamed')
         THEN CASE WHEN t[i] <> '' AND NOT contains(t[i], 'Unnamed') THEN t[i]
                   WHEN NOT contains(b[i], 'Unnamed') THEN b[i] ELSE 'Col' END
         WHEN contains(t[i], 'Unnamed') THEN b[i]
         ELSE t[i] || '_' || b[i] END, chr(10), ' '), '@WS')) AS names
  FROM filled
), numbered AS (
  SELECT file, list_transform(range(1, width + 1), lambda i:
    CASE WHEN len(list_filter(list_slice(names, 1, i - 1), lambda y: y = names[i])) > 0
         THEN names[i] || '_' || CAST(len(list_filter(list_slice(names, 1, i - 1), lambda y: y = names[i])) AS VARCHAR)
         ELSE names[i] END) AS names
  FROM named
), cols AS (
  SELECT file, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS name FROM numbered
), kept AS (
  SELECT DISTINCT file, CAST(p AS INTEGER) AS position
  FROM (SELECT file, cells, unnest(range(0, len(cells))) AS p FROM r WHERE row_idx >= 6)
  WHERE cells[p + 1] IS NOT NULL
)
SELECT c.file, c.position, c.name, k.position IS NOT NULL AS kept
FROM cols c LEFT JOIN kept k ON k.file = c.file AND k.position = c.position
""".replace("@WS", WHITESPACE_CHARS)


def _keyword_rows() -> str:
    rows = [f"('{side}', '{role}', '{word}')"
            for side, table in (("books", sh.BOOK_ROLES), ("portal", sh.PORTAL_ROLES))
            for role, words in table.items() for word in words]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS k(side, role, keyword)"


_LAYOUT_SQL = """
WITH r AS (SELECT DISTINCT file, sheet, row_idx, cells FROM sheet_rows),
bh AS (
  SELECT file, CAST(coalesce(min(row_idx) FILTER (WHERE len(list_filter(cells, lambda c:
           c IS NOT NULL AND (contains(upper(c), 'GSTIN') OR contains(upper(c), 'INVOICE')
                              OR contains(upper(c), 'BILL') OR contains(upper(c), 'VOUCHER')))) > 0), 0) AS INTEGER) AS h
  FROM r WHERE starts_with(file, 'books/') GROUP BY file
), bw AS (
  SELECT r.file, bh.h, max(len(r.cells)) AS width FROM r JOIN bh ON bh.file = r.file WHERE r.row_idx >= bh.h
  GROUP BY r.file, bh.h
), bhead AS (
  SELECT bw.file, bw.width, coalesce(hr.cells, []) AS hc
  FROM bw LEFT JOIN r hr ON hr.file = bw.file AND hr.row_idx = bw.h
), braw AS (
  SELECT file, width, list_transform(range(1, width + 1), lambda i:
           coalesce(hc[i], 'Unnamed: ' || CAST(i - 1 AS VARCHAR))) AS names
  FROM bhead
), bnames AS (
  SELECT file, 'books' AS side, list_transform(range(1, width + 1), lambda i:
    CASE WHEN len(list_filter(list_slice(names, 1, i - 1), lambda y: y = names[i])) > 0
         THEN names[i] || '.' || CAST(len(list_filter(list_slice(names, 1, i - 1), lambda y: y = names[i])) AS VARCHAR)
         ELSE names[i] END) AS names
  FROM braw
), pnames AS (
  SELECT file, 'portal' AS side, list(name ORDER BY position) AS names FROM (@PORTAL) GROUP BY file
), names AS (SELECT * FROM bnames UNION ALL SELECT * FROM pnames),
data AS (
  SELECT r.file, r.row_idx, r.cells FROM r JOIN bh ON bh.file = r.file WHERE r.row_idx > bh.h
  UNION ALL
  SELECT r.file, r.row_idx, r.cells FROM r JOIN pnames p ON p.file = r.file WHERE r.sheet = 'B2B' AND r.row_idx >= 6
), keptpos AS (
  SELECT file, list_sort(list(DISTINCT p)) AS kept FROM (
    SELECT file, cells, unnest(range(0, len(cells))) AS p FROM data) WHERE cells[p + 1] IS NOT NULL GROUP BY file
), layout AS (
  SELECT n.file, n.side, coalesce(k.kept, []) AS kept,
         list_transform(coalesce(k.kept, []), lambda p: n.names[p + 1]) AS knames
  FROM names n LEFT JOIN keptpos k ON k.file = n.file
), kw AS (@KEYWORDS),
roles AS (
  SELECT l.file, l.side, kw.role,
         min(i - 1) FILTER (WHERE contains(upper(trim(l.knames[i], '@WS')), kw.keyword)) AS position
  FROM layout l JOIN kw ON kw.side = l.side, LATERAL (SELECT unnest(range(1, len(l.knames) + 1)) AS i)
  GROUP BY l.file, l.side, kw.role
)
"""

SHEET_RECORDS_SQL = (_LAYOUT_SQL + """
SELECT d.file, d.row_idx, l.knames AS names, list_transform(l.kept, lambda p: d.cells[p + 1]) AS cells
FROM data d JOIN layout l ON l.file = d.file
WHERE len(list_filter(list_transform(l.kept, lambda p: d.cells[p + 1]), lambda c: c IS NOT NULL)) > 0
""")

SHEET_ROLES_SQL = (_LAYOUT_SQL + """
, files AS (SELECT DISTINCT file, split_part(file, '/', 1) AS side FROM r)
, grid AS (SELECT f.file, kw.role, l.knames FROM files f JOIN (SELECT DISTINCT side, role FROM kw) kw ON kw.side = f.side
           LEFT JOIN layout l ON l.file = f.file)
SELECT g.file, g.role, g.knames[ro.position + 1] AS "column", CAST(ro.position AS INTEGER) AS position
FROM grid g LEFT JOIN roles ro ON ro.file = g.file AND ro.role = g.role
""")

SHEET_ROLE_CHECK_SQL = (_LAYOUT_SQL + """
, per AS (
  SELECT f.file, CASE WHEN starts_with(f.file, 'books/') THEN 'books' ELSE 'portal' END AS side,
         bool_or(r2.sheet = 'B2B') AS has_b2b
  FROM (SELECT DISTINCT file FROM r WHERE starts_with(file, 'books/') OR starts_with(file, 'portal/')) f
  JOIN r r2 ON r2.file = f.file GROUP BY f.file
), bound AS (
  SELECT file, bool_or(role = 'invoice' AND position IS NOT NULL) AS inv, bool_or(role = 'gstin' AND position IS NOT NULL) AS gst,
         bool_or(role = 'date' AND position IS NOT NULL) AS dt, bool_or(role IN ('igst', 'cgst', 'total') AND position IS NOT NULL) AS tax
  FROM roles GROUP BY file
), missing AS (
  SELECT per.file,
         CASE WHEN per.side = 'portal' AND NOT per.has_b2b THEN ['B2B']
              ELSE list_filter([CASE WHEN NOT coalesce(b.inv, false) THEN 'invoice' END,
                                CASE WHEN NOT coalesce(b.gst, false) THEN 'gstin' END,
                                CASE WHEN NOT coalesce(b.dt, false) THEN 'date' END,
                                CASE WHEN per.side = 'books' AND NOT coalesce(b.tax, false) THEN 'tax' END],
                               lambda x: x IS NOT NULL) END AS missing
  FROM per LEFT JOIN bound b ON b.file = per.file
)
SELECT file, missing FROM missing WHERE len(missing) > 0
""")

for _name in ("SHEET_RECORDS_SQL", "SHEET_ROLES_SQL", "SHEET_ROLE_CHECK_SQL"):
    globals()[_name] = (globals()[_name].replace("@PORTAL", PORTAL_HEADERS_SQL)
                        .replace("@KEYWORDS", _keyword_rows()).replace("@WS", WHITESPACE_CHARS))


def _trimmed(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE_CHARS}')"


def _date_text(expr: str) -> str:
    d = _trimmed(expr)
    parsed = (f"coalesce("
              f"CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END, "
              f"CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              f"THEN CAST(try_strptime({d}, '%Y-%m-%d %H:%M:%S') AS DATE) END, "
              f"CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({d}, '%d/%m/%Y') AS DATE) END, "
              f"CASE WHEN regexp_full_match({d}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({d}, '%d-%m-%Y') AS DATE) END)")
    return f"coalesce(strftime({parsed}, '%d-%m-%Y'), {d})"


def _amount(expr: str) -> str:
    t = _trimmed(expr)
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DECIMAL(20,6)) "
            f"ELSE CAST(0 AS DECIMAL(20,6)) END")


SHEET_INVOICE_LINES_SQL = _LAYOUT_SQL.replace("@PORTAL", PORTAL_HEADERS_SQL).replace(
    "@KEYWORDS", _keyword_rows()).replace("@WS", WHITESPACE_CHARS) + f"""
, pos AS (
  SELECT file, side,
         max(position) FILTER (WHERE role = 'invoice') AS inv_pos, max(position) FILTER (WHERE role = 'gstin') AS gst_pos,
         max(position) FILTER (WHERE role = 'date') AS date_pos, max(position) FILTER (WHERE role = 'igst') AS igst_pos,
         max(position) FILTER (WHERE role = 'cgst') AS cgst_pos, max(position) FILTER (WHERE role = 'sgst') AS sgst_pos,
         max(position) FILTER (WHERE role = 'total') AS total_pos
  FROM roles GROUP BY file, side
), usable AS (
  SELECT * FROM pos WHERE inv_pos IS NOT NULL AND gst_pos IS NOT NULL AND date_pos IS NOT NULL
     AND (side = 'portal' OR igst_pos IS NOT NULL OR cgst_pos IS NOT NULL OR total_pos IS NOT NULL)
     AND file IN (SELECT file FROM r WHERE starts_with(file, 'books/') OR sheet = 'B2B')
), rec AS (
  SELECT d.file, d.row_idx, list_transform(l.kept, lambda p: d.cells[p + 1]) AS cells
  FROM data d JOIN layout l ON l.file = d.file
), cells AS (
  SELECT u.side, rec.file, rec.row_idx, rec.cells[u.inv_pos + 1] AS inv, rec.cells[u.gst_pos + 1] AS gst,
         rec.cells[u.date_pos + 1] AS dt, rec.cells[u.igst_pos + 1] AS i, rec.cells[u.cgst_pos + 1] AS c,
         rec.cells[u.sgst_pos + 1] AS s, rec.cells[u.total_pos + 1] AS t, u.total_pos, u.igst_pos, u.cgst_pos
  FROM rec JOIN usable u ON u.file = rec.file
  WHERE len(list_filter(rec.cells, lambda x: x IS NOT NULL)) > 0
)
SELECT side, file, row_idx,
       nullif(upper({_trimmed("inv")}), '') AS invoice_key, nullif(upper({_trimmed("gst")}), '') AS gstin_key,
       {_date_text("dt")} AS date_text, {_amount("i")} AS igst, {_amount("c")} AS cgst, {_amount("s")} AS sgst,
       CASE WHEN side = 'books' AND total_pos IS NOT NULL THEN {_amount("t")} END AS total_tax,
       side = 'books' AND total_pos IS NOT NULL AND igst_pos IS NULL AND cgst_pos IS NULL AS total_only
FROM cells
"""

RECONCILED_WORKBOOKS_SQL = """
WITH l AS (@LINES),
c AS (
  SELECT side, invoice_key, gstin_key, first(date_text ORDER BY file, row_idx) AS date_text,
         CAST(sum(igst) AS DECIMAL(20,6)) AS igst, CAST(sum(cgst) AS DECIMAL(20,6)) AS cgst,
         CAST(sum(sgst) AS DECIMAL(20,6)) AS sgst,
         CAST(sum(CASE WHEN total_only THEN coalesce(total_tax, 0) ELSE igst + cgst + sgst END) AS DECIMAL(20,6)) AS total,
         bool_or(total_only) AS by_total
  FROM l GROUP BY side, invoice_key, gstin_key
), b AS (SELECT * FROM c WHERE side = 'books'), p AS (SELECT * FROM c WHERE side = 'portal'),
j AS (
  SELECT coalesce(b.invoice_key, p.invoice_key) AS invoice_key, coalesce(b.gstin_key, p.gstin_key) AS gstin_key,
         b.date_text AS book_date, p.date_text AS portal_date,
         b.igst AS book_igst, b.cgst AS book_cgst, b.sgst AS book_sgst,
         p.igst AS portal_igst, p.cgst AS portal_cgst, p.sgst AS portal_sgst,
         b.total AS bt, p.total AS pt, coalesce(b.by_total, false) AS by_total,
         b.side IS NOT NULL AS has_b, p.side IS NOT NULL AS has_p
  FROM b FULL OUTER JOIN p ON b.invoice_key = p.invoice_key AND b.gstin_key = p.gstin_key
), d AS (
  SELECT *, has_b AND has_p AS paired,
         CASE WHEN has_b AND has_p AND NOT by_total THEN CAST(round_even(book_igst - portal_igst, 2) AS DECIMAL(20,2)) END AS diff_igst,
         CASE WHEN has_b AND has_p AND NOT by_total THEN CAST(round_even(book_cgst - portal_cgst, 2) AS DECIMAL(20,2)) END AS diff_cgst,
         CASE WHEN has_b AND has_p AND NOT by_total THEN CAST(round_even(book_sgst - portal_sgst, 2) AS DECIMAL(20,2)) END AS diff_sgst,
         CASE WHEN has_b AND has_p AND by_total THEN CAST(round_even(bt - pt, 2) AS DECIMAL(20,2)) END AS diff_total
  FROM j
)
SELECT invoice_key, gstin_key, book_date, portal_date, book_igst, book_cgst, book_sgst,
       portal_igst, portal_cgst, portal_sgst, diff_igst, diff_cgst, diff_sgst,
       CASE WHEN paired AND book_date IS NOT DISTINCT FROM portal_date
                 AND (CASE WHEN by_total THEN abs(diff_total) <= 1
                           ELSE abs(diff_igst) <= 1 AND abs(diff_cgst) <= 1 AND abs(diff_sgst) <= 1 END)
            THEN 'matched' WHEN paired THEN 'mismatched'
            WHEN has_b THEN 'missing_in_portal' ELSE 'missing_in_books' END AS status,
       CASE WHEN by_total THEN 'total' ELSE 'component' END AS mode,
       CASE WHEN by_total THEN bt END AS book_total,
       CASE WHEN paired AND by_total THEN pt END AS portal_total,
       diff_total
FROM d
""".replace("@LINES", SHEET_INVOICE_LINES_SQL)
