"""Invoice lines: normalisation, consolidation per invoice, duplicate lines, supplier counts.

Both the purchase register ("books") and the tax portal's statement ("portal") arrive as text.
Lines are normalised into match keys, a canonical date text and decimal tax components, then
consolidated to one row per (invoice_key, gstin_key) per side.

Scale notes. A line may be delivered twice under one ``row_ord``; copies are removed with a
full-row ``distinct`` (a hash aggregate with a map-side partial step), which spreads a hot copy
group over all tasks. Consolidation is a second aggregate keyed only by the two key parts, with
a map-side partial step that reduces a hot invoice before the shuffle; its output stays
partitioned and sorted on exactly the columns the reconciliation join uses, so that join adds
neither an exchange nor a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.amounts import parse_amount
from pettyledger.functions.dates import parse_date_text
from pettyledger.functions.text import clean_text, match_key, null_if_blank
from pettyledger.schemas import TAX

BOOKS = "books"
PORTAL = "portal"

# date_kind codes: the first line's date text is a readable date, unreadable text, or null.
DATE_PARSED, DATE_RAW, DATE_NULL = 0, 1, 2


def typed_lines(df: DataFrame, side: str, total_col: str | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed working form of one side's lines (not yet de-duplicated).

    The work is split into stacked projections (trim once, parse once, then classify), and
    the optimizer keeps them apart because each trimmed or parsed value is used several times;
    a single projection would re-run the trimming expression for every use.
    """
    texts = ["invoice_no", "gstin", "invoice_date", "igst", "cgst", "sgst"] + (
        [total_col] if total_col else [])
    trimmed = df.select(F.col("row_ord"), *carry, *[clean_text(c).alias(c) for c in texts])
    total = parse_amount(total_col, trimmed=True) if total_col else F.lit(None).cast(TAX)
    parsed = trimmed.select(
        F.lit(side).alias("side"),
        F.col("row_ord"), *carry,
        null_if_blank(F.upper("invoice_no")).alias("invoice_key"),
        null_if_blank(F.upper("gstin")).alias("gstin_key"),
        parse_date_text("invoice_date", trimmed=True).alias("date_val"),
        F.col("invoice_date").alias("date_trimmed"),
        parse_amount("igst", trimmed=True).alias("igst"),
        parse_amount("cgst", trimmed=True).alias("cgst"),
        parse_amount("sgst", trimmed=True).alias("sgst"),
        total.alias("total_tax"),
    )
    return parsed.select(
        "side", "row_ord", *carry, "invoice_key", "gstin_key", "date_val",
        F.when(F.col("date_val").isNotNull(), F.lit(DATE_PARSED))
         .when(F.col("date_trimmed").isNotNull(), F.lit(DATE_RAW))
         .otherwise(F.lit(DATE_NULL)).cast("tinyint").alias("date_kind"),
        F.when(F.col("date_val").isNull(), F.col("date_trimmed")).alias("raw_date"),
        "igst", "cgst", "sgst", "total_tax")


def typed_book_lines(book_lines: DataFrame) -> DataFrame:
    """Distinct typed book lines: one row per ``row_ord`` (copies are identical)."""
    return typed_lines(book_lines, BOOKS, "total_tax").distinct()


def typed_portal_lines(portal_lines: DataFrame) -> DataFrame:
    """Distinct typed portal lines: one row per ``row_ord``."""
    return typed_lines(portal_lines, PORTAL, None).distinct()


def date_text_of(date_val: Column, date_kind: Column, raw_date: Column) -> Column:
    """Canonical ``dd-MM-yyyy`` text for a readable date, else the trimmed raw text."""
    return F.when(date_kind == DATE_PARSED, F.date_format(date_val, "dd-MM-yyyy")) \
            .when(date_kind == DATE_RAW, raw_date)


def normalized_lines(book_lines: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """One row per side and distinct row_ord with keys, canonical date text and taxes."""
    def shape(typed: DataFrame) -> DataFrame:
        return typed.select(
            "side", "row_ord", "invoice_key", "gstin_key",
            date_text_of(F.col("date_val"), F.col("date_kind"), F.col("raw_date")).alias("date_text"),
            "igst", "cgst", "sgst", "total_tax")
    return shape(typed_book_lines(book_lines)).unionByName(shape(typed_portal_lines(portal_lines)))


def consolidate(typed: DataFrame, side: str, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per (invoice_key, gstin_key) of one side's distinct typed lines.

    Null key parts group together (a group-by compares nulls as equal). Taxes are summed,
    ``total`` is the books' total column or the portal's component sum, ``date_text`` is that of
    the line with the smallest row_ord, and ``line_count`` counts distinct row_ord values.

    ``min_by`` over the date text makes this a sort-based aggregate. Its output is sorted by the
    keys, so the reconciliation's sort-merge join reuses both that order and the partitioning,
    and the lines are scanned and parsed once.
    """
    keys = ["invoice_key", "gstin_key"]
    total_expr = (F.col("total_tax") if side == BOOKS
                  else F.col("igst") + F.col("cgst") + F.col("sgst"))
    date_text = date_text_of(F.col("date_val"), F.col("date_kind"), F.col("raw_date"))
    return (typed
            .select(*keys, "row_ord", date_text.alias("date_text"), "igst", "cgst", "sgst",
                    total_expr.alias("line_total"), *[c for c in typed.columns if c in ("total_only",)])
            .groupBy(*keys)
            .agg(F.min_by("date_text", "row_ord").alias("date_text"),
                 F.sum("igst").cast(TAX).alias("igst"),
                 F.sum("cgst").cast(TAX).alias("cgst"),
                 F.sum("sgst").cast(TAX).alias("sgst"),
                 F.sum(F.coalesce("line_total", F.lit(0))).cast(TAX).alias("total"),
                 F.count(F.lit(1)).alias("line_count"),
                 *[agg.alias(name) for name, agg in (extra_aggs or {}).items()])
            .select(F.lit(side).alias("side"), *keys, "date_text", "igst", "cgst", "sgst", "total",
                    "line_count", *(extra_aggs or {})))


def consolidated_books(book_lines: DataFrame) -> DataFrame:
    return consolidate(typed_book_lines(book_lines), BOOKS)


def consolidated_portal(portal_lines: DataFrame) -> DataFrame:
    return consolidate(typed_portal_lines(portal_lines), PORTAL)


def consolidated_invoices(book_lines: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """Both sides' consolidated invoices with their component sums and line counts."""
    cols = ["side", "invoice_key", "gstin_key", "date_text", "igst", "cgst", "sgst", "line_count"]
    return (consolidated_books(book_lines).select(*cols)
            .unionByName(consolidated_portal(portal_lines).select(*cols)))


def invoice_totals(book_lines: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """One total tax per invoice and side: books sum their total column, the portal its components."""
    cols = ["side", "invoice_key", "gstin_key", "date_text", "total", "line_count"]
    return (consolidated_books(book_lines).select(*cols)
            .unionByName(consolidated_portal(portal_lines).select(*cols)))


RAW_LINE_COLUMNS = ["row_ord", "invoice_no", "gstin", "invoice_date", "igst", "cgst", "sgst"]


def duplicate_lines(book_lines: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """Every distinct line whose non-null key occurs on two or more lines of its side.

    Key counts come from a partial-then-final aggregate, so a hot key never lands whole on one
    task before it is counted; the join back to the lines is planned by adaptive execution
    (a broadcast when the duplicated keys are few, otherwise a skew-split sort-merge join).
    """
    def one_side(raw: DataFrame, side: str) -> DataFrame:
        lines = (raw.select(*RAW_LINE_COLUMNS).distinct()
                 .withColumn("invoice_key", match_key("invoice_no"))
                 .withColumn("gstin_key", match_key("gstin"))
                 .where(F.col("invoice_key").isNotNull() & F.col("gstin_key").isNotNull()))
        counts = (lines.groupBy("invoice_key", "gstin_key")
                  .agg(F.count(F.lit(1)).alias("occurrences"))
                  .where(F.col("occurrences") > 1))
        return (lines.join(counts, ["invoice_key", "gstin_key"], "inner")
                .select(F.lit(side).alias("side"), "row_ord", "invoice_key", "gstin_key",
                        "invoice_no", "gstin", "invoice_date", "igst", "cgst", "sgst",
                        "occurrences"))
    return one_side(book_lines, BOOKS).unionByName(one_side(portal_lines, PORTAL))


def approx_supplier_invoice_counts(book_lines: DataFrame, portal_lines: DataFrame,
                                   log2_buckets: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct invoice keys per side and supplier GSTIN.

    Each task keeps one small sketch per supplier and merges them after the shuffle, so a
    supplier holding a large share of the lines costs no more than any other. Small
    counts are exact, and with 4,096 buckets about 99% of the others fall within 5% of the count.
    """
    def one_side(raw: DataFrame, side: str) -> DataFrame:
        return (raw.select(match_key("invoice_no").alias("invoice_key"),
                           match_key("gstin").alias("gstin_key"))
                .where(F.col("gstin_key").isNotNull())
                .groupBy("gstin_key")
                .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("invoice_key", log2_buckets)),
                                F.lit(0)).cast("double").alias("invoices"))
                .select(F.lit(side).alias("side"), "gstin_key", "invoices"))
    return one_side(book_lines, BOOKS).unionByName(one_side(portal_lines, PORTAL))


def late_reported_invoices(portal_lines: DataFrame) -> DataFrame:
    """Per supplier GSTIN on the portal: invoices, how many were first reported in a return
    period later than the invoice's month, the longest such delay in periods, and invoices
    whose date could not be read.

    Lines are de-duplicated and consolidated per (invoice_key, gstin_key) like the portal side
    of the reconciliation; an invoice's date is its first line's, its reporting period the
    earliest ``return_period`` (``MMyyyy``) among its lines. Both aggregates are hash aggregates
    with map-side partial steps, so a supplier with a large share of lines is reduced early.
    """
    period_text = F.col("return_period")
    period = F.when(period_text.rlike(r"^[0-9]{6}$"),
                    F.call_function("try_to_date", F.concat(F.lit("01"), period_text), F.lit("ddMMyyyy")))
    lines = (typed_lines(portal_lines, PORTAL, None, carry=("return_period",))
             .withColumn("period", period).drop("return_period").distinct())
    invoices = (lines.groupBy("invoice_key", "gstin_key")
                .agg(F.min_by("date_val", "row_ord").alias("invoice_date"), F.min("period").alias("period")))
    months = (F.year("period") * 12 + F.month("period")) - (F.year("invoice_date") * 12 + F.month("invoice_date"))
    return (invoices.where(F.col("gstin_key").isNotNull())
            .withColumn("delay", months)
            .groupBy("gstin_key")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("delay") > 0).cast("long").alias("late_invoices"),
                 F.coalesce(F.max(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0)).cast("int")
                 .alias("max_delay_periods"),
                 F.count_if(F.col("invoice_date").isNull()).cast("long").alias("undated_invoices")))
