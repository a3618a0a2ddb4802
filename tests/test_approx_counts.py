"""Approximate distinct invoice counts per supplier stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from pettyledger.operators import invoices as inv
from pettyledger.plans import reconciliation as R


def test_estimates_are_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    books, portal = R._lines(spark, base)
    approx = inv.approx_supplier_invoice_counts(books, portal)
    exact = (inv.normalized_lines(books, portal).where(F.col("gstin_key").isNotNull())
             .groupBy("side", "gstin_key").agg(F.countDistinct("invoice_key").alias("exact")))
    rows = approx.join(exact, ["side", "gstin_key"], "full_outer").collect()
    assert all(r.invoices is not None and r.exact is not None for r in rows)
    errors = [abs(r.invoices - r.exact) / max(r.exact, 1) for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
