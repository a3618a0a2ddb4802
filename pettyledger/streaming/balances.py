"""Running account totals over a stream of vouchers, back-dated ones included.

The totals are a streaming aggregation keyed by account with no watermark, so a voucher
keyed months after its date is never dropped. The state store (checkpointed) remembers the
totals across restarts, and each micro-batch appends only the accounts it changed, tagged
with its epoch; the current totals are, per account, the row of the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.schemas import LEDGER_ENTRIES, MONEY_SUM
from pettyledger.streaming.common import read_epochs, read_landing, run_to_completion, write_epoch

BALANCE_SCHEMA = ("account string, entries long, received decimal(22,2), spent decimal(22,2), "
                  "balance decimal(22,2), last_entry_date date")


def running_totals(vouchers: DataFrame) -> DataFrame:
    """Per non-null account: row count, receipts, spend, balance and latest dated voucher."""
    agg = (vouchers.where(F.col("account").isNotNull())
           .groupBy("account")
           .agg(F.count(F.lit(1)).alias("entries"),
                F.sum(F.coalesce("received", F.lit(0))).alias("r"),
                F.sum(F.coalesce("spent", F.lit(0))).alias("s"),
                F.max("entry_date").alias("last_entry_date")))
    return agg.select("account", "entries",
                      F.col("r").cast(MONEY_SUM).alias("received"), F.col("s").cast(MONEY_SUM).alias("spent"),
                      (F.col("r") - F.col("s")).cast(MONEY_SUM).alias("balance"), "last_entry_date")


def start(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    """Run the balance stream over vouchers landing in ``landing_dir``."""
    totals = running_totals(read_landing(spark, landing_dir, LEDGER_ENTRIES, files_per_trigger))

    def store(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, state_dir, epoch_id)
    writer = (totals.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return run_to_completion(writer, available_now)


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest totals of every account seen so far."""
    rows = read_epochs(spark, state_dir, BALANCE_SCHEMA)
    latest = rows.groupBy("account").agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, ["account", "epoch"]).drop("epoch")
