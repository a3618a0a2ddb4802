"""Continuous bulk import: upload sheets are validated and upserted as they land.

Each micro-batch (rows of whole upload batches, possibly several) is de-duplicated, stripped of
batches an earlier epoch already handled, validated batch by batch, and split: rejected
batches go to quarantine, accepted ones are consolidated per (batch, key) and stored under the
epoch. The merged ledger is read from the stored ledger plus every applied batch, with the
same "last batch by upload time, then id, wins" rule as the batch import, so the result does
not depend on how batches were grouped into micro-batches or on restarts (a replayed epoch
writes identical rows to a fresh attempt folder, and readers take one attempt per epoch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.operators import imports as imp
from pettyledger.schemas import IMPORT_ROWS
from pettyledger.sources.book import store_book
from pettyledger.streaming.common import join_path, read_epochs, read_landing, run_to_completion, write_epoch

VERDICT_SCHEMA = "batch_id long, status string, rows long, bad_rows long, first_bad_row int"
APPLIED_SCHEMA = ("batch_id long, _k_date date, _n_date boolean, _k_account string, _n_account boolean, "
                  "_k_category string, _n_category boolean, description string, "
                  "received decimal(28,2), spent decimal(28,2), uploaded_at timestamp, first_row long")


def _apply_batch(spark: SparkSession, state_dir: str):
    verdict_dir = join_path(state_dir, "batches")
    applied_dir = join_path(state_dir, "applied")
    quarantine_dir = join_path(state_dir, "quarantine")

    def apply(rows: DataFrame, epoch_id: int) -> None:
        seen = read_epochs(spark, verdict_dir, VERDICT_SCHEMA, below=epoch_id).select("batch_id")
        fresh = rows.distinct().join(seen, "batch_id", "left_anti").persist()
        verdicts = imp.validate_batches(fresh)
        stored = verdicts.persist()
        write_epoch(stored, verdict_dir, epoch_id)
        write_epoch(imp.quarantined_rows(fresh, stored), quarantine_dir, epoch_id)
        normalized = imp.normalize_rows(fresh, stored)
        per_batch = (imp.encode_key(normalized).groupBy("batch_id", *imp.ENCODED_KEY)
                     .agg(F.sum("received").alias("received"), F.sum("spent").alias("spent"),
                          F.min("uploaded_at").alias("uploaded_at"), F.min("row_ord").alias("first_row")))
        write_epoch(per_batch, applied_dir, epoch_id)
        stored.unpersist()
        fresh.unpersist()
    return apply


def start(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    """Run the import stream over upload rows landing in ``landing_dir``."""
    rows = read_landing(spark, landing_dir, IMPORT_ROWS, files_per_trigger)
    writer = rows.writeStream.foreachBatch(_apply_batch(spark, state_dir)).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def applied_values(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per key, the sums of the last applied batch (the batch-import rule over stored epochs)."""
    applied = read_epochs(spark, join_path(state_dir, "applied"), APPLIED_SCHEMA).drop("epoch")
    return imp.latest_of_batches(applied)


def merged_ledger(spark: SparkSession, ledger: DataFrame, import_rows: DataFrame, state_dir: str) -> DataFrame:
    """The upserted ledger: stored ledger consolidated, with every applied batch merged in.

    ``import_rows`` is the landed upload table, used only for the smallest row_ord that bounds
    new ids (the same bound as a batch import over the same rows).
    """
    return imp.merge_import(imp.consolidated_ledger_keys(ledger), applied_values(spark, state_dir),
                            imp.id_bounds(ledger, import_rows))


def store_merged_book(spark: SparkSession, ledger: DataFrame, import_rows: DataFrame, accounts: DataFrame,
                      categories: DataFrame, state_dir: str, out_dir: str) -> DataFrame:
    """Store the merged ledger with both extended masters as a book under ``out_dir``; returns the ledger.

    ``ledger`` needs ``recorded_at``.
    """
    merged = merged_ledger(spark, ledger, import_rows, state_dir)
    stored = store_book(spark, out_dir, merged, lambda rows: imp.sync_masters(rows, accounts, categories))
    return stored.select(*merged.drop("recorded_at").columns)
