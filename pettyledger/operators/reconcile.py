"""Reconciliation of consolidated purchase-register invoices against the tax portal.

One full outer join on (invoice_key, gstin_key) classifies every consolidated invoice of
either side: ``matched``, ``mismatched``, ``missing_in_portal`` or ``missing_in_books``. The
paired view, the perfect matches, the mismatch bucket, both missing lists and the counts are
all read off that single join, so each of them costs one join and no extra passes.

Both join inputs are aggregates grouped by exactly the join keys, so the sort-merge join reuses
their hash partitioning. Each key occurs at most once per side after consolidation, so the
join itself cannot be skewed however many lines a supplier or invoice has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pettyledger.functions.text import clean_text, match_key
from pettyledger.operators import invoices as inv
from pettyledger.schemas import TAX, TAX_DIFF

KEYS = ["invoice_key", "gstin_key"]
TOLERANCE = 1  # rupees, inclusive, applied to each rounded difference

MATCHED = "matched"
MISMATCHED = "mismatched"
MISSING_IN_PORTAL = "missing_in_portal"
MISSING_IN_BOOKS = "missing_in_books"
STATUSES = [MATCHED, MISMATCHED, MISSING_IN_PORTAL, MISSING_IN_BOOKS]

RECON_COLUMNS = ["invoice_key", "gstin_key", "book_date", "portal_date",
                 "book_igst", "book_cgst", "book_sgst", "portal_igst", "portal_cgst", "portal_sgst",
                 "diff_igst", "diff_cgst", "diff_sgst", "status"]
PAIR_COLUMNS = RECON_COLUMNS[:-1] + ["tax_ok", "date_ok"]


def rounded_diff(book: Column, portal: Column) -> Column:
    """Signed book minus portal, rounded half-even to two places."""
    return F.bround(book - portal, 2).cast(TAX_DIFF)


def within_tolerance(diff: Column, tolerance: float = TOLERANCE) -> Column:
    return F.abs(diff) <= F.lit(tolerance)


def dates_agree(book_date: Column, portal_date: Column) -> Column:
    """Trimmed date texts are equal; two nulls are equal, one null is not."""
    return clean_text(book_date).eqNullSafe(clean_text(portal_date))


def _side(df: DataFrame, prefix: str, amounts: list[str]) -> DataFrame:
    cols = [F.col(k) for k in KEYS] + [F.col("date_text").alias(f"{prefix}_date")]
    cols += [F.col(a).alias(f"{prefix}_{a}") for a in amounts]
    cols += [F.col("line_count").alias(f"{prefix}_lines"), F.lit(True).alias(f"_{prefix}")]
    return df.select(*cols)


def outer_pairs(books: DataFrame, portal: DataFrame, amounts: list[str], how: str = "full_outer") -> DataFrame:
    """Outer join of the two consolidated sides on both key parts.

    A key with a null part never equals anything, so such invoices stay unpaired on their side.
    """
    joined = _side(books, "book", amounts).join(_side(portal, "portal", amounts), KEYS, how)
    return joined.withColumn("_paired", F.coalesce(F.col("_book") & F.col("_portal"), F.lit(False)))


def status_of(paired: Column, ok: Column) -> Column:
    return (F.when(paired & ok, F.lit(MATCHED))
             .when(paired, F.lit(MISMATCHED))
             .when(F.col("_book").isNotNull(), F.lit(MISSING_IN_PORTAL))
             .otherwise(F.lit(MISSING_IN_BOOKS)))


def reconcile(books: DataFrame, portal: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Classify every consolidated invoice of either side by its three tax components and date.

    Returns the reconciliation columns plus ``tax_ok`` and ``date_ok`` (null when unpaired).
    """
    joined = outer_pairs(books, portal, ["igst", "cgst", "sgst"])
    paired = F.col("_paired")
    diffs = {f"diff_{a}": F.when(paired, rounded_diff(F.col(f"book_{a}"), F.col(f"portal_{a}")))
             for a in ["igst", "cgst", "sgst"]}
    joined = joined.withColumns(diffs)
    tax_ok = (within_tolerance(F.col("diff_igst"), tolerance)
              & within_tolerance(F.col("diff_cgst"), tolerance)
              & within_tolerance(F.col("diff_sgst"), tolerance))
    date_ok = dates_agree(F.col("book_date"), F.col("portal_date"))
    joined = joined.withColumns({
        "tax_ok": F.when(paired, tax_ok),
        "date_ok": F.when(paired, date_ok),
    })
    joined = joined.withColumn("status", status_of(paired, F.col("tax_ok") & F.col("date_ok")))
    return joined.select(*RECON_COLUMNS, "tax_ok", "date_ok", "book_lines", "portal_lines")


def invoice_pairs(recon: DataFrame) -> DataFrame:
    """Keys present on both sides, with differences and both verdicts."""
    return recon.where(F.col("status").isin(MATCHED, MISMATCHED)).select(*PAIR_COLUMNS)


def perfect_matches(recon: DataFrame) -> DataFrame:
    """Pairs agreeing on tax and date, with the books side's values."""
    return recon.where(F.col("status") == MATCHED).select(
        *KEYS, F.col("book_date").alias("date_text"), F.col("book_igst").alias("igst"),
        F.col("book_cgst").alias("cgst"), F.col("book_sgst").alias("sgst"))


def mismatched_invoices(recon: DataFrame) -> DataFrame:
    """Pairs failing on tax, on date or on both, as one bucket."""
    return recon.where(F.col("status") == MISMATCHED).select(*PAIR_COLUMNS)


def _missing(recon: DataFrame, status: str, prefix: str) -> DataFrame:
    return recon.where(F.col("status") == status).select(
        *KEYS, F.col(f"{prefix}_date").alias("date_text"),
        *[F.col(f"{prefix}_{a}").alias(a) for a in ["igst", "cgst", "sgst"]],
        F.col(f"{prefix}_lines").alias("line_count"))


def missing_in_portal(recon: DataFrame) -> DataFrame:
    """Books invoices the portal never reported, with the books side's values."""
    return _missing(recon, MISSING_IN_PORTAL, "book")


def missing_in_books(recon: DataFrame) -> DataFrame:
    """Portal invoices absent from the register, with the portal side's values."""
    return _missing(recon, MISSING_IN_BOOKS, "portal")


def status_counts(recon: DataFrame) -> DataFrame:
    """One row with the number of invoices per status, zeros included."""
    return recon.agg(*[F.count_if(F.col("status") == s).cast("long").alias(s) for s in STATUSES])


def reconcile_totals(books: DataFrame, portal: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Classify invoices by total tax: the books' total against the portal's component sum.

    Moving tax between components changes nothing here; unpaired invoices keep null diffs.
    """
    joined = outer_pairs(books, portal, ["total"])
    paired = F.col("_paired")
    diff = F.when(paired, rounded_diff(F.col("book_total"), F.col("portal_total")))
    joined = joined.withColumn("diff_total", diff)
    ok = within_tolerance(F.col("diff_total"), tolerance) & dates_agree(F.col("book_date"),
                                                                       F.col("portal_date"))
    return joined.select(*KEYS, status_of(paired, ok).alias("status"), "book_date", "portal_date",
                         "book_total", "portal_total", "diff_total")


def suggest_matches(books: DataFrame, portal: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Likely counterparts of invoices left alone because one key part is blank or mistyped.

    ``books`` and ``portal`` are distinct typed lines. Candidates are a side's unpaired invoices
    and its single lines without one key part. Two of them belong together if the other part and
    the date are equal and each tax differs by at most the tolerance. ``sole`` marks pairs whose
    members stand in no other pair.

    A supplier may have very many invoices on one day, so the join also runs on the total tax in
    steps wider than the tolerances together, each portal candidate standing in three steps.
    """
    taxes = ["igst", "cgst", "sgst"]
    values = ["row_ord", "date_text", *taxes]
    first = {"row_ord": F.min("row_ord")}
    both_parts = F.col("invoice_key").isNotNull() & F.col("gstin_key").isNotNull()
    pairs = outer_pairs(inv.consolidate(books.where(both_parts), inv.BOOKS, first),
                        inv.consolidate(portal.where(both_parts), inv.PORTAL, first), ["row_ord", *taxes])
    unpaired = pairs.where(~F.col("_paired")).select(
        F.when(F.col("_book"), F.lit(inv.BOOKS)).otherwise(F.lit(inv.PORTAL)).alias("side"), *KEYS,
        F.coalesce("book_row_ord", "portal_row_ord").alias("row_ord"),
        F.coalesce("book_date", "portal_date").alias("date_text"),
        *[F.coalesce(f"book_{t}", f"portal_{t}").alias(t) for t in taxes])
    date_text = inv.date_text_of(F.col("date_val"), F.col("date_kind"), F.col("raw_date")).alias("date_text")
    partial = books.unionByName(portal).where(~both_parts).select("side", *KEYS, "row_ord", date_text, *taxes)
    step = F.floor((F.col("igst") + F.col("cgst") + F.col("sgst")) / F.lit(3 * tolerance + 1)).cast("decimal(20,0)")
    candidates = (unpaired.unionByName(partial).where(F.col("date_text").isNotNull())
                  .withColumn("step", step).checkpoint(eager=True))

    def side(name: str, prefix: str) -> DataFrame:
        of_side = candidates.where(F.col("side") == name)
        return of_side.select("step", *[F.col(c).alias(f"{prefix}_{c}") for c in (*KEYS, *values)])

    near = side(inv.PORTAL, "portal").withColumn("step", F.explode(F.array(*[F.col("step") + i for i in (-1, 0, 1)])))
    close = F.lit(True)
    for t in taxes:
        close = close & within_tolerance(rounded_diff(F.col(f"book_{t}"), F.col(f"portal_{t}")), tolerance)

    def sharing(key: str, label: str) -> DataFrame:
        b, p = side(inv.BOOKS, "book"), near
        same = (b["step"] == p["step"]) & (F.col("book_date_text") == F.col("portal_date_text")) & (
            F.col(f"book_{key}") == F.col(f"portal_{key}"))
        return b.join(p, same).where(close).select(
            "book_row_ord", "portal_row_ord", *[f"{s}_{k}" for s in ("book", "portal") for k in KEYS],
            F.lit(label).alias("shared"))

    found = sharing("gstin_key", "gstin").unionByName(sharing("invoice_key", "invoice"))
    for s in ("book", "portal"):
        found = found.withColumn(f"{s}_pairs", F.count(F.lit(1)).over(Window.partitionBy(f"{s}_row_ord")))
    return found.withColumn("sole", (F.col("book_pairs") == 1) & (F.col("portal_pairs") == 1)).drop(
        "book_pairs", "portal_pairs")


def _fmt2(c: Column) -> Column:
    """Two decimals, a leading minus for negatives, no digit grouping."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def stacked_mismatches(recon: DataFrame) -> DataFrame:
    """Two rows per mismatched invoice: the books side with its differences, then the portal side
    with the date verdict. ``inline`` over a two-element array keeps this a narrow projection."""
    alert_books = F.concat(F.lit("IGST Diff: "), _fmt2(F.col("diff_igst")),
                           F.lit(" | CGST: "), _fmt2(F.col("diff_cgst")),
                           F.lit(" | SGST: "), _fmt2(F.col("diff_sgst")))
    alert_portal = F.when(F.col("date_ok"), F.lit("Dates Match: Yes")).otherwise(F.lit("Dates Match: No"))

    def row(seq: int, source: str, prefix: str, alert: Column) -> Column:
        return F.struct(F.lit(seq).alias("seq"), F.lit(source).alias("source"),
                        F.col(f"{prefix}_date").alias("date_text"),
                        F.col(f"{prefix}_igst").cast(TAX).alias("igst"),
                        F.col(f"{prefix}_cgst").cast(TAX).alias("cgst"),
                        F.col(f"{prefix}_sgst").cast(TAX).alias("sgst"),
                        alert.alias("alert"))
    return (recon.where(F.col("status") == MISMATCHED)
            .select(*KEYS, F.inline(F.array(row(1, "books", "book", alert_books),
                                            row(2, "portal", "portal", alert_portal)))))


def mismatch_flags(recon: DataFrame) -> DataFrame:
    """Which fields disagree in each mismatched invoice; taxes use unrounded differences."""
    mism = recon.where(F.col("status") == MISMATCHED)
    flags = [(F.abs(F.col(f"book_{a}") - F.col(f"portal_{a}")) > F.lit(TOLERANCE)).alias(f"{a}_flag")
             for a in ["igst", "cgst", "sgst"]]
    return mism.select(*KEYS, (~dates_agree(F.col("book_date"), F.col("portal_date"))).alias("date_flag"),
                       *flags)


def supplier_summary(recon: DataFrame) -> DataFrame:
    """Outcome counts and each side's tax per supplier GSTIN (null GSTINs form one row).

    A supplier holding a large share of invoices is reduced by the map-side partial aggregate
    before the shuffle, so no task receives all of its rows.
    """
    wide = "decimal(24,6)"
    book_tax = F.when(F.col("book_igst").isNotNull(),
                      F.col("book_igst") + F.col("book_cgst") + F.col("book_sgst"))
    portal_tax = F.when(F.col("portal_igst").isNotNull(),
                        F.col("portal_igst") + F.col("portal_cgst") + F.col("portal_sgst"))
    agg = recon.groupBy("gstin_key").agg(
        *[F.count_if(F.col("status") == s).cast("long").alias(s) for s in STATUSES],
        F.coalesce(F.sum(book_tax), F.lit(0)).cast(wide).alias("book_tax"),
        F.coalesce(F.sum(portal_tax), F.lit(0)).cast(wide).alias("portal_tax"))
    return agg.withColumn("net_diff", (F.col("book_tax") - F.col("portal_tax")).cast(wide))


def monthly_counts(recon: DataFrame) -> DataFrame:
    """Outcome counts per invoice month (``yyyy-MM``) of the books date, else the portal date."""
    text = F.when(F.col("book_lines").isNotNull(), F.col("book_date")).otherwise(F.col("portal_date"))
    canonical = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    month = F.when(canonical, F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2)))
    return (recon.withColumn("month", month).groupBy("month")
            .agg(*[F.count_if(F.col("status") == s).cast("long").alias(s) for s in STATUSES]))


AGE_BUCKETS = [(1, "0-1 months"), (3, "1-3 months"), (6, "3-6 months")]
AGE_BEYOND = "6+ months"
UNDATED = "undated"


def supplier_aging(recon: DataFrame, as_of: DataFrame) -> DataFrame:
    """Register invoices the portal never showed, per supplier and age bucket.

    ``as_of`` is one row with column ``as_of`` (a date); an invoice's age is the whole months
    from its register date to that date. Undated invoices (date text not in canonical form)
    form their own bucket.
    """
    missing = recon.where(F.col("status") == MISSING_IN_PORTAL)
    invoice_date = F.call_function(
        "try_to_date", F.when(F.col("book_date").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.col("book_date")),
        F.lit("dd-MM-yyyy"))
    aged = missing.crossJoin(F.broadcast(as_of)).withColumn(
        "_months", F.floor(F.months_between(F.col("as_of"), invoice_date)))
    bucket = F.when(F.col("_months").isNull(), F.lit(UNDATED))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(F.col("_months") < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_BEYOND))
    return (aged.withColumn("age_bucket", bucket)
            .groupBy("gstin_key", "age_bucket")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum(F.col("book_igst") + F.col("book_cgst") + F.col("book_sgst")).cast("decimal(24,6)")
                 .alias("tax")))


def tax_credit_by_period(recon: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """Per return period, the tax that the portal credits: claimable, disputed, unbooked or blocked.

    An invoice counts in the period of its first line, and is blocked if any of its lines is not
    marked as available for credit.
    """
    available = F.coalesce(F.lower(clean_text("itc_available")) == "yes", F.lit(False))
    credits = portal_lines.groupBy(match_key("invoice_no").alias("key"), match_key("gstin").alias("supplier")).agg(
        F.min_by("return_period", "row_ord").alias("return_period"), F.min(available).alias("available"))
    standing = (F.when(~F.col("available"), "blocked").when(F.col("status") == MATCHED, "claimable")
                .when(F.col("status") == MISMATCHED, "disputed").otherwise("unbooked"))
    rows = recon.where(F.col("status") != MISSING_IN_PORTAL).join(
        credits, F.col("invoice_key").eqNullSafe(F.col("key")) & F.col("gstin_key").eqNullSafe(F.col("supplier")))
    taxes = ["igst", "cgst", "sgst"]
    sums = rows.groupBy("return_period", standing.alias("standing")).agg(
        F.count(F.lit(1)).alias("invoices"), *[F.sum(f"portal_{t}").cast("decimal(24,6)").alias(t) for t in taxes])
    return sums.withColumn("total_tax", (F.col("igst") + F.col("cgst") + F.col("sgst")).cast("decimal(24,6)"))
