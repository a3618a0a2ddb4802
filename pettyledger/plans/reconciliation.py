"""Reconciliation jobs over stored register and portal line tables.

Every function here takes the session and the folder holding the tables (``book_lines``,
``portal_lines``) and returns a DataFrame. ``reconcile_invoices`` and ``reconcile_total_mode``
also write their per-invoice result and the status counts under a fresh folder.

The ``*_SQL`` constants state the same results in plain SQL over the two line tables (DuckDB
dialect); the tests run them as an independent check of the Spark plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.functions.dates import utc_date
from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.functions.text import WHITESPACE_CLASS
from pettyledger.session import new_output_dir
from pettyledger.sources.tables import read_table, write_new


def _lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "book_lines"), read_table(spark, base_dir, "portal_lines")


def reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full per-invoice reconciliation with verdict and line-count columns."""
    books, portal = _lines(spark, base_dir)
    return rec.reconcile(inv.consolidated_books(books), inv.consolidated_portal(portal))


def normalize_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.normalized_lines(*_lines(spark, base_dir))


def consolidate_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.consolidated_invoices(*_lines(spark, base_dir))


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.invoice_totals(*_lines(spark, base_dir))


def duplicate_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.duplicate_lines(*_lines(spark, base_dir))


def approx_supplier_invoice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.approx_supplier_invoice_counts(*_lines(spark, base_dir))


def invoice_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.invoice_pairs(reconciliation(spark, base_dir))


def perfect_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.perfect_matches(reconciliation(spark, base_dir))


def mismatched_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.mismatched_invoices(reconciliation(spark, base_dir))


def missing_in_portal(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.missing_in_portal(reconciliation(spark, base_dir))


def missing_in_books(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.missing_in_books(reconciliation(spark, base_dir))


def recon_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.status_counts(reconciliation(spark, base_dir))


def stacked_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.stacked_mismatches(reconciliation(spark, base_dir))


def mismatch_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.mismatch_flags(reconciliation(spark, base_dir))


def supplier_recon_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.supplier_summary(reconciliation(spark, base_dir))


def monthly_recon_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.monthly_counts(reconciliation(spark, base_dir))


def late_reported_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier, invoices the portal shows first in a later return period than their month."""
    return inv.late_reported_invoices(read_table(spark, base_dir, "portal_lines"))


def supplier_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices missing on the portal per supplier and age, as of the latest portal load date."""
    books, portal = _lines(spark, base_dir)
    recon = rec.reconcile(inv.consolidated_books(books), inv.consolidated_portal(portal))
    as_of = portal.agg(utc_date(F.max("loaded_at")).alias("as_of"))
    return rec.supplier_aging(recon, as_of)


def suggest_invoice_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counterparts for unmatched invoices whose number or supplier was left blank or mistyped."""
    books, portal = _lines(spark, base_dir)
    return rec.suggest_matches(inv.typed_book_lines(books), inv.typed_portal_lines(portal))


def tax_credit_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.tax_credit_by_period(reconciliation(spark, base_dir), read_table(spark, base_dir, "portal_lines"))


def total_mode_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    books, portal = _lines(spark, base_dir)
    return rec.reconcile_totals(inv.consolidated_books(books), inv.consolidated_portal(portal))


def total_mode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.status_counts(total_mode_reconciliation(spark, base_dir))


def write_reconciliation(result: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store a per-invoice result partitioned by status, then its status counts.

    The counts are computed from the written table, so the join runs once, and the returned
    frames read the stored files: their lineage starts at the written table.
    """
    spark = result.sparkSession
    invoices_path = os.path.join(out_dir, "invoices")
    write_new(result, invoices_path, partition_by=["status"])
    stored = spark.read.parquet(invoices_path).select(*result.columns)
    counts_path = os.path.join(out_dir, "status_counts")
    write_new(rec.status_counts(stored).coalesce(1), counts_path)
    return stored, spark.read.parquet(counts_path)


def run_reconciliation(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Whole component-tax reconciliation job: returns (per-invoice result, status counts)."""
    result = reconciliation(spark, base_dir).select(*rec.RECON_COLUMNS)
    return write_reconciliation(result, out_dir)


def reconcile_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the reconciliation job into a fresh folder and return the stored per-invoice table."""
    stored, _ = run_reconciliation(spark, base_dir, new_output_dir(spark, "reconcile_invoices"))
    return stored


def run_total_mode(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Whole total-tax reconciliation job: returns (per-invoice result, status counts)."""
    return write_reconciliation(total_mode_reconciliation(spark, base_dir), out_dir)


def reconcile_total_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    stored, _ = run_total_mode(spark, base_dir, new_output_dir(spark, "reconcile_total_mode"))
    return stored


# ---------------------------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, tables registered as views).

_WS = WHITESPACE_CLASS

NORMALIZED_LINES_SQL = r"""
WITH raw AS (
  SELECT DISTINCT 'books' AS side, row_ord, invoice_no, gstin, invoice_date, igst, cgst, sgst, total_tax
  FROM book_lines
  UNION ALL
  SELECT DISTINCT 'portal', row_ord, invoice_no, gstin, invoice_date, igst, cgst, sgst, NULL
  FROM portal_lines
), trimmed AS (
  SELECT side, row_ord,
         regexp_replace(invoice_no, '\A@WS+|@WS+\z', '', 'g') AS inv,
         regexp_replace(gstin, '\A@WS+|@WS+\z', '', 'g') AS gst,
         regexp_replace(invoice_date, '\A@WS+|@WS+\z', '', 'g') AS d,
         regexp_replace(igst, '\A@WS+|@WS+\z', '', 'g') AS i,
         regexp_replace(cgst, '\A@WS+|@WS+\z', '', 'g') AS c,
         regexp_replace(sgst, '\A@WS+|@WS+\z', '', 'g') AS s,
         regexp_replace(total_tax, '\A@WS+|@WS+\z', '', 'g') AS t
  FROM raw
), parsed AS (
  SELECT *, coalesce(
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END
    ) AS dv
  FROM trimmed
)
SELECT side, row_ord,
       CASE WHEN upper(inv) <> '' THEN upper(inv) END AS invoice_key,
       CASE WHEN upper(gst) <> '' THEN upper(gst) END AS gstin_key,
       coalesce(strftime(dv, '%d-%m-%Y'), d) AS date_text,
       CASE WHEN regexp_full_match(i, '-?[0-9]+(\.[0-9]+)?') THEN CAST(i AS DECIMAL(20,6)) ELSE CAST(0 AS DECIMAL(20,6)) END AS igst,
       CASE WHEN regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?') THEN CAST(c AS DECIMAL(20,6)) ELSE CAST(0 AS DECIMAL(20,6)) END AS cgst,
       CASE WHEN regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?') THEN CAST(s AS DECIMAL(20,6)) ELSE CAST(0 AS DECIMAL(20,6)) END AS sgst,
       CASE WHEN side = 'portal' THEN NULL
            WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DECIMAL(20,6))
            ELSE CAST(0 AS DECIMAL(20,6)) END AS total_tax
FROM parsed
""".replace("@WS", _WS)

CONSOLIDATED_INVOICES_SQL = f"""
WITH lines AS ({NORMALIZED_LINES_SQL})
SELECT side, invoice_key, gstin_key,
       first(date_text ORDER BY row_ord) AS date_text,
       CAST(sum(igst) AS DECIMAL(20,6)) AS igst,
       CAST(sum(cgst) AS DECIMAL(20,6)) AS cgst,
       CAST(sum(sgst) AS DECIMAL(20,6)) AS sgst,
       CAST(count(*) AS BIGINT) AS line_count
FROM lines GROUP BY side, invoice_key, gstin_key
"""

RECONCILED_INVOICES_SQL = f"""
WITH inv AS ({CONSOLIDATED_INVOICES_SQL}),
b AS (SELECT * FROM inv WHERE side = 'books'),
p AS (SELECT * FROM inv WHERE side = 'portal'),
j AS (
  SELECT coalesce(b.invoice_key, p.invoice_key) AS invoice_key,
         coalesce(b.gstin_key, p.gstin_key) AS gstin_key,
         b.date_text AS book_date, p.date_text AS portal_date,
         b.igst AS book_igst, b.cgst AS book_cgst, b.sgst AS book_sgst,
         p.igst AS portal_igst, p.cgst AS portal_cgst, p.sgst AS portal_sgst,
         b.side IS NOT NULL AS has_b, p.side IS NOT NULL AS has_p
  FROM b FULL OUTER JOIN p ON b.invoice_key = p.invoice_key AND b.gstin_key = p.gstin_key
), d AS (
  SELECT *,
    CASE WHEN has_b AND has_p THEN CAST(round_even(book_igst - portal_igst, 2) AS DECIMAL(20,2)) END AS diff_igst,
    CASE WHEN has_b AND has_p THEN CAST(round_even(book_cgst - portal_cgst, 2) AS DECIMAL(20,2)) END AS diff_cgst,
    CASE WHEN has_b AND has_p THEN CAST(round_even(book_sgst - portal_sgst, 2) AS DECIMAL(20,2)) END AS diff_sgst
  FROM j
)
SELECT invoice_key, gstin_key, book_date, portal_date, book_igst, book_cgst, book_sgst,
       portal_igst, portal_cgst, portal_sgst, diff_igst, diff_cgst, diff_sgst,
       CASE WHEN has_b AND has_p AND abs(diff_igst) <= 1 AND abs(diff_cgst) <= 1 AND abs(diff_sgst) <= 1
                 AND book_date IS NOT DISTINCT FROM portal_date THEN 'matched'
            WHEN has_b AND has_p THEN 'mismatched'
            WHEN has_b THEN 'missing_in_portal'
            ELSE 'missing_in_books' END AS status
FROM d
"""

RECON_COUNTS_SQL = f"""
WITH r AS ({RECONCILED_INVOICES_SQL})
SELECT CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'mismatched') AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE status = 'missing_in_portal') AS BIGINT) AS missing_in_portal,
       CAST(count(*) FILTER (WHERE status = 'missing_in_books') AS BIGINT) AS missing_in_books
FROM r
"""

DUPLICATE_INVOICE_LINES_SQL = r"""
WITH raw AS (
  SELECT DISTINCT 'books' AS side, row_ord, invoice_no, gstin, invoice_date, igst, cgst, sgst FROM book_lines
  UNION ALL
  SELECT DISTINCT 'portal', row_ord, invoice_no, gstin, invoice_date, igst, cgst, sgst FROM portal_lines
), k AS (
  SELECT *, nullif(upper(regexp_replace(invoice_no, '\A@WS+|@WS+\z', '', 'g')), '') AS invoice_key,
            nullif(upper(regexp_replace(gstin, '\A@WS+|@WS+\z', '', 'g')), '') AS gstin_key
  FROM raw
), c AS (
  SELECT *, count(*) OVER (PARTITION BY side, invoice_key, gstin_key) AS occurrences
  FROM k WHERE invoice_key IS NOT NULL AND gstin_key IS NOT NULL
)
SELECT side, row_ord, invoice_key, gstin_key, invoice_no, gstin, invoice_date, igst, cgst, sgst,
       CAST(occurrences AS BIGINT) AS occurrences
FROM c WHERE occurrences > 1
""".replace("@WS", _WS)

TOTAL_MODE_RECONCILIATION_SQL = f"""
WITH lines AS ({NORMALIZED_LINES_SQL}),
inv AS (
  SELECT side, invoice_key, gstin_key, first(date_text ORDER BY row_ord) AS date_text,
         CAST(sum(CASE WHEN side = 'books' THEN total_tax ELSE igst + cgst + sgst END) AS DECIMAL(20,6)) AS total
  FROM lines GROUP BY side, invoice_key, gstin_key
),
b AS (SELECT * FROM inv WHERE side = 'books'),
p AS (SELECT * FROM inv WHERE side = 'portal'),
j AS (
  SELECT coalesce(b.invoice_key, p.invoice_key) AS invoice_key,
         coalesce(b.gstin_key, p.gstin_key) AS gstin_key,
         b.date_text AS book_date, p.date_text AS portal_date,
         b.total AS book_total, p.total AS portal_total,
         b.side IS NOT NULL AS has_b, p.side IS NOT NULL AS has_p,
         CASE WHEN b.side IS NOT NULL AND p.side IS NOT NULL
              THEN CAST(round_even(b.total - p.total, 2) AS DECIMAL(20,2)) END AS diff_total
  FROM b FULL OUTER JOIN p ON b.invoice_key = p.invoice_key AND b.gstin_key = p.gstin_key
)
SELECT invoice_key, gstin_key,
       CASE WHEN has_b AND has_p AND abs(diff_total) <= 1 AND book_date IS NOT DISTINCT FROM portal_date THEN 'matched'
            WHEN has_b AND has_p THEN 'mismatched'
            WHEN has_b THEN 'missing_in_portal' ELSE 'missing_in_books' END AS status,
       book_date, portal_date, book_total, portal_total, diff_total
FROM j
"""

_PAIRS = f"""
WITH r AS ({RECONCILED_INVOICES_SQL})
SELECT invoice_key, gstin_key, book_date, portal_date, book_igst, book_cgst, book_sgst,
       portal_igst, portal_cgst, portal_sgst, diff_igst, diff_cgst, diff_sgst,
       abs(diff_igst) <= 1 AND abs(diff_cgst) <= 1 AND abs(diff_sgst) <= 1 AS tax_ok,
       book_date IS NOT DISTINCT FROM portal_date AS date_ok, status
FROM r WHERE status IN ('matched', 'mismatched')
"""

INVOICE_PAIRS_SQL = f"""
SELECT * EXCLUDE (status) FROM ({_PAIRS})
"""

PERFECT_MATCHES_SQL = f"""
SELECT invoice_key, gstin_key, book_date AS date_text, book_igst AS igst, book_cgst AS cgst, book_sgst AS sgst
FROM ({_PAIRS}) WHERE status = 'matched'
"""

MISMATCHED_INVOICES_SQL = f"""
SELECT * EXCLUDE (status) FROM ({_PAIRS}) WHERE status = 'mismatched'
"""

MISSING_IN_PORTAL_SQL = f"""
WITH inv AS ({CONSOLIDATED_INVOICES_SQL}),
b AS (SELECT * FROM inv WHERE side = 'books'), p AS (SELECT * FROM inv WHERE side = 'portal')
SELECT invoice_key, gstin_key, date_text, igst, cgst, sgst, line_count FROM b
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.invoice_key = b.invoice_key AND p.gstin_key = b.gstin_key)
"""

MISSING_IN_BOOKS_SQL = f"""
WITH inv AS ({CONSOLIDATED_INVOICES_SQL}),
b AS (SELECT * FROM inv WHERE side = 'books'), p AS (SELECT * FROM inv WHERE side = 'portal')
SELECT invoice_key, gstin_key, date_text, igst, cgst, sgst, line_count FROM p
WHERE NOT EXISTS (SELECT 1 FROM b WHERE p.invoice_key = b.invoice_key AND p.gstin_key = b.gstin_key)
"""

INVOICE_TOTALS_SQL = f"""
WITH lines AS ({NORMALIZED_LINES_SQL})
SELECT side, invoice_key, gstin_key, first(date_text ORDER BY row_ord) AS date_text,
       CAST(sum(CASE WHEN side = 'books' THEN total_tax ELSE igst + cgst + sgst END) AS DECIMAL(20,6)) AS total,
       CAST(count(*) AS BIGINT) AS line_count
FROM lines GROUP BY side, invoice_key, gstin_key
"""

TOTAL_MODE_COUNTS_SQL = f"""
WITH r AS ({TOTAL_MODE_RECONCILIATION_SQL})
SELECT CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'mismatched') AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE status = 'missing_in_portal') AS BIGINT) AS missing_in_portal,
       CAST(count(*) FILTER (WHERE status = 'missing_in_books') AS BIGINT) AS missing_in_books
FROM r
"""

STACKED_MISMATCHES_SQL = f"""
WITH m AS ({MISMATCHED_INVOICES_SQL})
SELECT invoice_key, gstin_key, 1 AS seq, 'books' AS source, book_date AS date_text,
       book_igst AS igst, book_cgst AS cgst, book_sgst AS sgst,
       'IGST Diff: ' || CAST(diff_igst AS VARCHAR) || ' | CGST: ' || CAST(diff_cgst AS VARCHAR)
       || ' | SGST: ' || CAST(diff_sgst AS VARCHAR) AS alert
FROM m
UNION ALL
SELECT invoice_key, gstin_key, 2, 'portal', portal_date, portal_igst, portal_cgst, portal_sgst,
       CASE WHEN date_ok THEN 'Dates Match: Yes' ELSE 'Dates Match: No' END
FROM m
"""

MISMATCH_FLAGS_SQL = f"""
SELECT invoice_key, gstin_key, NOT date_ok AS date_flag,
       abs(book_igst - portal_igst) > 1 AS igst_flag, abs(book_cgst - portal_cgst) > 1 AS cgst_flag,
       abs(book_sgst - portal_sgst) > 1 AS sgst_flag
FROM ({MISMATCHED_INVOICES_SQL})
"""

SUPPLIER_RECON_SUMMARY_SQL = f"""
WITH r AS ({RECONCILED_INVOICES_SQL}),
s AS (
  SELECT gstin_key,
         CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
         CAST(count(*) FILTER (WHERE status = 'mismatched') AS BIGINT) AS mismatched,
         CAST(count(*) FILTER (WHERE status = 'missing_in_portal') AS BIGINT) AS missing_in_portal,
         CAST(count(*) FILTER (WHERE status = 'missing_in_books') AS BIGINT) AS missing_in_books,
         CAST(coalesce(sum(book_igst + book_cgst + book_sgst), 0) AS DECIMAL(24,6)) AS book_tax,
         CAST(coalesce(sum(portal_igst + portal_cgst + portal_sgst), 0) AS DECIMAL(24,6)) AS portal_tax
  FROM r GROUP BY gstin_key
)
SELECT *, CAST(book_tax - portal_tax AS DECIMAL(24,6)) AS net_diff FROM s
"""

MONTHLY_RECON_COUNTS_SQL = f"""
WITH r AS ({RECONCILED_INVOICES_SQL}),
t AS (SELECT *, CASE WHEN status IN ('matched', 'mismatched', 'missing_in_portal') THEN book_date
                     ELSE portal_date END AS d FROM r)
SELECT CASE WHEN regexp_full_match(d, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN substr(d, 7, 4) || '-' || substr(d, 4, 2) END AS month,
       CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'mismatched') AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE status = 'missing_in_portal') AS BIGINT) AS missing_in_portal,
       CAST(count(*) FILTER (WHERE status = 'missing_in_books') AS BIGINT) AS missing_in_books
FROM t GROUP BY 1
"""

SUPPLIER_AGING_SQL = f"""
WITH r AS ({RECONCILED_INVOICES_SQL}),
a AS (SELECT CAST(max(loaded_at) AS DATE) AS as_of FROM portal_lines),
m AS (
  SELECT r.*, CASE WHEN regexp_full_match(book_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                   THEN CAST(strptime(book_date, '%d-%m-%Y') AS DATE) END AS d, a.as_of
  FROM r, a WHERE status = 'missing_in_portal'
), aged AS (
  SELECT *, CASE WHEN d IS NULL THEN NULL
                 ELSE (year(as_of) - year(d)) * 12 + month(as_of) - month(d)
                      - CASE WHEN day(as_of) < day(d) AND NOT (day(as_of) = day(last_day(as_of)) AND day(d) >= day(as_of))
                             THEN 1 ELSE 0 END END AS months
  FROM m
)
SELECT gstin_key,
       CASE WHEN months IS NULL THEN 'undated' WHEN months < 1 THEN '0-1 months' WHEN months < 3 THEN '1-3 months'
            WHEN months < 6 THEN '3-6 months' ELSE '6+ months' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(book_igst + book_cgst + book_sgst) AS DECIMAL(24,6)) AS tax
FROM aged GROUP BY 1, 2
"""

LATE_REPORTED_INVOICES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT row_ord, gstin, invoice_no, invoice_date, return_period FROM portal_lines
), lines AS (
  SELECT n.row_ord, n.invoice_key, n.gstin_key, r.return_period,
         CASE WHEN regexp_full_match(n.date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
              THEN CAST(strptime(n.date_text, '%d-%m-%Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(r.return_period, '[0-9]{{6}}')
              THEN CAST(try_strptime('01' || r.return_period, '%d%m%Y') AS DATE) END AS p
  FROM ({NORMALIZED_LINES_SQL}) n JOIN raw r ON r.row_ord = n.row_ord
  WHERE n.side = 'portal'
), inv AS (
  SELECT invoice_key, gstin_key, first(d ORDER BY row_ord) AS d, min(p) AS p FROM lines GROUP BY 1, 2
), delays AS (
  SELECT *, (year(p) * 12 + month(p)) - (year(d) * 12 + month(d)) AS delay FROM inv WHERE gstin_key IS NOT NULL
)
SELECT gstin_key, CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_invoices,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_periods,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS undated_invoices
FROM delays GROUP BY gstin_key
"""

SUGGESTED_MATCHES_SQL = f"""
WITH n AS ({NORMALIZED_LINES_SQL}),
c AS (
  SELECT side, invoice_key, gstin_key, min(row_ord) AS row_ord, first(date_text ORDER BY row_ord) AS date_text,
         sum(igst) AS igst, sum(cgst) AS cgst, sum(sgst) AS sgst
  FROM n WHERE invoice_key IS NOT NULL AND gstin_key IS NOT NULL GROUP BY ALL
), candidates AS (
  SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.side <> c.side AND o.invoice_key = c.invoice_key
                                                        AND o.gstin_key = c.gstin_key)
  UNION ALL
  SELECT side, invoice_key, gstin_key, row_ord, date_text, igst, cgst, sgst
  FROM n WHERE invoice_key IS NULL OR gstin_key IS NULL
), pairs AS (
  SELECT b.row_ord AS book_row_ord, p.row_ord AS portal_row_ord, b.invoice_key AS book_invoice_key,
         b.gstin_key AS book_gstin_key, p.invoice_key AS portal_invoice_key, p.gstin_key AS portal_gstin_key,
         CASE WHEN b.gstin_key = p.gstin_key THEN 'gstin' ELSE 'invoice' END AS shared
  FROM candidates b JOIN candidates p ON b.date_text = p.date_text
  WHERE b.side = 'books' AND p.side = 'portal' AND (b.gstin_key = p.gstin_key OR b.invoice_key = p.invoice_key)
    AND abs(round_even(b.igst - p.igst, 2)) <= 1 AND abs(round_even(b.cgst - p.cgst, 2)) <= 1
    AND abs(round_even(b.sgst - p.sgst, 2)) <= 1
)
SELECT *, count(*) OVER (PARTITION BY book_row_ord) = 1 AND count(*) OVER (PARTITION BY portal_row_ord) = 1 AS sole
FROM pairs
"""
