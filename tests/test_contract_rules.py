"""Small hand-made cases of rules that data of any size must keep."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from pettyledger.operators import imports, invoices, reconcile
from pettyledger.plans import ledger
from pettyledger.schemas import TABLES
from tests.conftest import data_folder


def test_an_amount_too_large_rejects_its_batch(spark):
    day = dt.datetime(2025, 4, 1)
    rows = [(1, 7, "a.xlsx", 2, "2025-04-01", "desk", "1", "Food", "x", "99999999999999999999", day),
            (2, 8, "b.xlsx", 2, "2025-04-01", "desk", "1", "Food", "x", "5", day)]
    uploaded = spark.createDataFrame(rows, TABLES["import_rows"])
    batches = imports.validate_batches(uploaded)
    assert {r.batch_id: r.status for r in batches.collect()} == {7: "rejected", 8: "accepted"}
    assert [r.reason for r in imports.quarantined_rows(uploaded, batches).collect()] == ["spent amount too large"]


def test_an_impossible_register_date_ages_as_undated(spark):
    recon = spark.createDataFrame([("31-02-2025", "G", 1, 1, 1, reconcile.MISSING_IN_PORTAL)],
                                  "book_date string, gstin_key string, book_igst int, book_cgst int, book_sgst int, status string")
    as_of = spark.createDataFrame([(dt.date(2025, 6, 1),)], "as_of date")
    assert [r.age_bucket for r in reconcile.supplier_aging(recon, as_of).collect()] == ["undated"]


def test_small_approximate_counts_are_close(spark):
    lines = spark.range(80_000).selectExpr("concat('I', id) as invoice_no", "concat('G', id div 4) as gstin")
    counts = invoices.approx_supplier_invoice_counts(lines, lines.limit(0))
    assert counts.where("abs(invoices - 4) > 0.6").count() == 0


def test_every_stored_ledger_file_is_in_order(spark, data_root, tmp_path):
    ledger.write_book(spark, data_folder(data_root, "sf0.01"), str(tmp_path / "book"))
    files = glob.glob(f"{tmp_path}/book/ledger_entries/*/*.parquet")
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(columns=["entry_date", "entry_id"]).to_pylist()
        keys = [(r["entry_date"] is None, r["entry_date"] or dt.date.min, r["entry_id"]) for r in rows]
        assert keys == sorted(keys)
