"""Reconciliation verdicts on hand-made register and portal lines."""

import datetime as dt

from pyspark.sql import functions as F

from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.schemas import BOOK_LINES, PORTAL_LINES

T0 = dt.datetime(2026, 4, 5, tzinfo=dt.timezone.utc)
GSTIN = "27ABCDE1234F1Z5"


def books_df(spark, lines):
    """lines: (row_ord, invoice_no, gstin, date_text, igst, cgst, sgst, total_tax)."""
    data = [(o, "books/a.xlsx", f"PV/{o}", inv_no, g, "Supplier", dt_, "0", i, c, s, t, None, T0)
            for o, inv_no, g, dt_, i, c, s, t in lines]
    return spark.createDataFrame(data, BOOK_LINES)


def portal_df(spark, lines):
    data = [(o, "portal/p.xlsx", "042026", g, "Supplier", inv_no, "Regular", dt_, "0", "Goa", "N", "0",
             i, c, s, "0", "Yes", T0) for o, inv_no, g, dt_, i, c, s in lines]
    return spark.createDataFrame(data, PORTAL_LINES)


def status_of(spark, book_lines, portal_lines):
    books, portal = books_df(spark, book_lines), portal_df(spark, portal_lines)
    out = rec.reconcile(inv.consolidated_books(books), inv.consolidated_portal(portal))
    return out.collect()


def one_pair(spark, b, p):
    rows = status_of(spark, [b], [p])
    assert len(rows) == 1
    return rows[0]


def test_case_and_padding_of_keys_do_not_matter(spark):
    r = one_pair(spark, (1, "\tinv-1", GSTIN.lower(), "2026-04-03", "100", "0", "0", None),
                 (1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00"))
    assert r.status == "matched"


def test_tolerance_is_inclusive_after_half_even_rounding(spark):
    for igst, status in [("101.00", "matched"), ("101.004", "matched"), ("101.01", "mismatched")]:
        r = one_pair(spark, (1, "INV-1", GSTIN, "2026-04-03", igst, "0", "0", None),
                     (1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00"))
        assert r.status == status, igst


def test_date_difference_and_flags(spark):
    books = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", "101.004", "0", "0", None)])
    portal = portal_df(spark, [(1, "INV-1", GSTIN, "04-04-2026", "100.00", "0.00", "0.00")])
    recon = rec.reconcile(inv.consolidated_books(books), inv.consolidated_portal(portal))
    flags = rec.mismatch_flags(recon).first()
    assert (flags.date_flag, flags.igst_flag, flags.cgst_flag) == (True, True, False)
    stacked = sorted(rec.stacked_mismatches(recon).collect(), key=lambda r: r.seq)
    assert stacked[0].alert == "IGST Diff: 1.00 | CGST: 0.00 | SGST: 0.00"
    assert stacked[1].alert == "Dates Match: No"


def test_split_lines_take_the_first_lines_date(spark):
    rows = status_of(spark,
                     [(1, "INV-1", GSTIN, "2026-04-03", "60", "0", "0", None),
                      (2, "INV-1", GSTIN, "2026-04-02", "40", "0", "0", None)],
                     [(1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00")])
    assert [r.status for r in rows] == ["matched"]


def test_a_line_keyed_twice_is_counted_twice_but_a_copy_once(spark):
    line = (1, "INV-1", GSTIN, "2026-04-03", "100", "0", "0", None)
    rows = status_of(spark, [line, (2, *line[1:])], [(1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00")])
    assert rows[0].status == "mismatched" and rows[0].diff_igst == 100
    rows = status_of(spark, [line, line], [(1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00")])
    assert rows[0].status == "matched"


def test_dates_match_on_raw_text_and_unreadable_tax_is_zero(spark):
    r = one_pair(spark, (1, "INV-1", GSTIN, "pending", "100", "0", "0", None),
                 (1, "INV-1", GSTIN, "pending", "100.00", "0.00", "0.00"))
    assert r.status == "matched"
    r = one_pair(spark, (1, "INV-1", GSTIN, "03/04/2026", "1,234.50", "0", "0", None),
                 (1, "INV-1", GSTIN, "03-04-2026", "1234.50", "0.00", "0.00"))
    assert r.status == "mismatched" and float(r.diff_igst) == -1234.50


def test_key_parts_are_never_joined_into_one_string(spark):
    rows = status_of(spark, [(1, "A_B", "C", "2026-04-03", "1", "0", "0", None)],
                     [(1, "A", "B_C", "03-04-2026", "1", "0", "0")])
    assert sorted(r.status for r in rows) == ["missing_in_books", "missing_in_portal"]


def test_blank_keys_never_match(spark):
    rows = status_of(spark, [(1, " ", GSTIN, "2026-04-03", "1", "0", "0", None)],
                     [(1, "", GSTIN, "03-04-2026", "1", "0", "0")])
    assert sorted(r.status for r in rows) == ["missing_in_books", "missing_in_portal"]


def test_total_mode_compares_total_against_component_sum(spark):
    books = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", None, None, None, "100")])
    portal = portal_df(spark, [(1, "INV-1", GSTIN, "03-04-2026", "0.00", "50.00", "50.00")])
    out = rec.reconcile_totals(inv.consolidated_books(books), inv.consolidated_portal(portal)).first()
    assert out.status == "matched" and out.diff_total == 0


def test_swapping_sides_swaps_missing_statuses(spark):
    b = [(1, "X-1", GSTIN, "03-04-2026", "1", "0", "0", None), (2, "X-2", GSTIN, "03-04-2026", "5", "0", "0", None)]
    p = [(1, "X-2", GSTIN, "03-04-2026", "3", "0", "0"), (2, "X-3", GSTIN, "03-04-2026", "1", "0", "0")]
    fwd = {(r.invoice_key, r.status, r.diff_igst) for r in status_of(spark, b, p)}
    assert fwd == {("X-1", "missing_in_portal", None), ("X-2", "mismatched", 2), ("X-3", "missing_in_books", None)}
    back = {(r.invoice_key, r.status, r.diff_igst)
            for r in status_of(spark, [(*x, None) for x in p], [x[:-1] for x in b])}
    assert back == {("X-1", "missing_in_books", None), ("X-2", "mismatched", -2), ("X-3", "missing_in_portal", None)}


def test_counts_include_zero_statuses(spark):
    books = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", "1", "0", "0", None)])
    portal = portal_df(spark, [(1, "INV-1", GSTIN, "03-04-2026", "1", "0", "0")])
    counts = rec.status_counts(rec.reconcile(inv.consolidated_books(books), inv.consolidated_portal(portal))).first()
    assert counts.asDict() == {"matched": 1, "mismatched": 0, "missing_in_portal": 0, "missing_in_books": 0}


def test_duplicate_lines_report_every_line(spark):
    books = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", "60", "0", "0", None),
                             (2, "inv-1 ", GSTIN, "2026-04-02", "40", "0", "0", None),
                             (3, "INV-2", GSTIN, "2026-04-02", "40", "0", "0", None)])
    portal = portal_df(spark, [(1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00")])
    dups = inv.duplicate_lines(books, portal).where(F.col("side") == "books").collect()
    assert sorted(r.row_ord for r in dups) == [1, 2] and {r.occurrences for r in dups} == {2}


def test_late_reporting_tolerates_a_malformed_period(spark):
    rows = [(1, "p.xlsx", "132025", GSTIN, "t", "I-1", "Regular", "03-04-2026", "0", "Goa", "N", "0",
             "1", "0", "0", "0", "Yes", T0),
            (2, "p.xlsx", "052026", GSTIN, "t", "I-2", "Regular", "03-04-2026", "0", "Goa", "N", "0",
             "1", "0", "0", "0", "Yes", T0)]
    out = inv.late_reported_invoices(spark.createDataFrame(rows, PORTAL_LINES)).first()
    assert (out.invoices, out.late_invoices, out.max_delay_periods) == (2, 1, 1)
