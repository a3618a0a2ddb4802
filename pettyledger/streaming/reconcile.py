"""Incremental reconciliation of register and portal lines arriving as streams.

Both line streams are typed and unioned into one stream. Each micro-batch appends its lines to a
line store partitioned by side and a hash bucket of the invoice key, then recomputes the
consolidation and the reconciliation only for the keys it touched, reading only the buckets it
touched, and stores those keys' result rows under the epoch. Copies of a line have the same key, so they meet there and
count once, also when they arrive in a later micro-batch or after a restart; no other record of the
lines seen is kept. The current result is, for every key, the rows of the latest epoch that touched
it, which equals a reconciliation of all lines received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.schemas import BOOK_LINES, PORTAL_LINES
from pettyledger.streaming.common import join_path, read_epochs, read_landing, run_to_completion, write_epoch

TYPED_COLUMNS = ["side", "row_ord", "invoice_key", "gstin_key", "date_val", "date_kind", "raw_date",
                 "igst", "cgst", "sgst", "total_tax"]
LINE_SCHEMA = ("side string, row_ord long, invoice_key string, gstin_key string, date_val date, "
               "date_kind tinyint, raw_date string, igst decimal(20,6), cgst decimal(20,6), "
               "sgst decimal(20,6), total_tax decimal(20,6), bucket int")
RESULT_SCHEMA = ("invoice_key string, gstin_key string, book_date string, portal_date string, "
                 "book_igst decimal(20,6), book_cgst decimal(20,6), book_sgst decimal(20,6), "
                 "portal_igst decimal(20,6), portal_cgst decimal(20,6), portal_sgst decimal(20,6), "
                 "diff_igst decimal(20,2), diff_cgst decimal(20,2), diff_sgst decimal(20,2), status string")
KEYS = ["invoice_key", "gstin_key"]
BUCKETS = 32  # for each side


def _key_hash() -> F.Column:
    return F.xxhash64(*KEYS)


def _lines_of_keys(lines: DataFrame, touched: DataFrame) -> DataFrame:
    """The distinct lines whose key occurs in ``touched``.

    Keys are found by their hash. Others with an equal hash come along whole and are recomputed rightly.
    """
    hashes = touched.select(_key_hash().alias("key_hash")).distinct().hint("shuffle_hash")
    return lines.withColumn("key_hash", _key_hash()).join(hashes, "key_hash", "left_semi").distinct()


def _update(spark: SparkSession, state_dir: str):
    lines_dir = join_path(state_dir, "lines")
    result_dir = join_path(state_dir, "invoices")

    def update(new_lines: DataFrame, epoch_id: int) -> None:
        bucketed = new_lines.withColumn("bucket", F.pmod(_key_hash(), F.lit(BUCKETS)).cast("int"))
        write_epoch(bucketed.repartition("side", "bucket"), lines_dir, epoch_id, ("side", "bucket"))
        stored = read_epochs(spark, lines_dir, LINE_SCHEMA, below=epoch_id + 1)
        fresh = stored.where(F.col("epoch") == epoch_id)
        buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
        lines = stored.where(F.col("bucket").isin(buckets)).drop("epoch", "bucket")
        affected = _lines_of_keys(lines, fresh)
        books = inv.consolidate(affected.where(F.col("side") == inv.BOOKS), inv.BOOKS)
        portal = inv.consolidate(affected.where(F.col("side") == inv.PORTAL), inv.PORTAL)
        write_epoch(rec.reconcile(books, portal).select(*rec.RECON_COLUMNS), result_dir, epoch_id)
    return update


def start(spark: SparkSession, books_dir: str, portal_dir: str, state_dir: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    """Run the incremental reconciliation over line files landing in two folders."""
    books = inv.typed_lines(read_landing(spark, books_dir, BOOK_LINES, files_per_trigger),
                            inv.BOOKS, "total_tax")
    portal = inv.typed_lines(read_landing(spark, portal_dir, PORTAL_LINES, files_per_trigger),
                             inv.PORTAL, None)
    lines = books.select(*TYPED_COLUMNS).unionByName(portal.select(*TYPED_COLUMNS))
    writer = (lines.writeStream.outputMode("append").foreachBatch(_update(spark, state_dir))
              .option("checkpointLocation", checkpoint))
    return run_to_completion(writer, available_now)


def current_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per invoice key, the result rows of the latest epoch that touched the key."""
    rows = read_epochs(spark, join_path(state_dir, "invoices"), RESULT_SCHEMA)
    last = F.max("epoch").over(Window.partitionBy(*KEYS))
    return rows.withColumn("last", last).where("epoch = last").drop("epoch", "last")


def store_result(spark: SparkSession, state_dir: str, out_path: str) -> DataFrame:
    """Write the current per-invoice result, partitioned by status, to a new ``out_path``."""
    from pettyledger.sources.tables import write_new
    write_new(current_result(spark, state_dir), out_path, partition_by=["status"])
    return spark.read.parquet(out_path)
