"""Keeping a cash book in order: year-end closing, name repairs, and uploads that came twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.text import clean_text
from pettyledger.operators.ranking import global_rank
from pettyledger.schemas import MONEY_SUM

OPENING_BALANCE = "Opening Balance"
UPLOAD_TEXTS = ["date_text", "name", "received_text", "category", "description", "spent_text"]


def close_year(ledger: DataFrame, closing_day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The archive of all vouchers up to a day, and the ledger that goes on from each account's balance.

    Undated vouchers stay in the ledger. ``ledger`` needs ``recorded_at``; an opening row gets the time of
    the last voucher that it stands for.
    """
    archived = ledger.where(F.col("entry_date") <= F.lit(closing_day))
    going_on = ledger.where(F.col("entry_date").isNull() | (F.col("entry_date") > F.lit(closing_day)))
    balance = F.sum(F.coalesce("received", F.lit(0)) - F.coalesce("spent", F.lit(0))).cast(MONEY_SUM)
    balances = archived.groupBy("account").agg(balance.alias("balance"), F.max("recorded_at").alias("recorded_at"))
    largest = ledger.agg(F.max("entry_id").alias("largest"))
    opening = global_rank(balances, [F.asc_nulls_first("account")], "place").crossJoin(F.broadcast(largest)).select(
        (F.col("largest") + F.col("place")).alias("entry_id"), F.lit(closing_day).alias("entry_date"), "account",
        F.greatest("balance", F.lit(0)).cast(MONEY_SUM).alias("received"), F.lit(None).cast("string").alias("category"),
        F.lit(OPENING_BALANCE).alias("description"), F.greatest(-F.col("balance"), F.lit(0)).cast(MONEY_SUM).alias("spent"),
        "recorded_at")
    return archived, going_on.select(*[F.col(c).cast(MONEY_SUM).alias(c) if c in ("received", "spent") else F.col(c)
                                       for c in opening.columns]).union(opening)


def name_repairs(ledger: DataFrame, master: DataFrame, column: str) -> DataFrame:
    """Each unregistered value of a ledger column with its number of ``entries`` and its ``replacement``, or null.

    It is the one registered value that is equal once both are trimmed or, if none is, once they are in
    upper case as well. Where several are, nothing is replaced.
    """
    registered = master.select(F.col(column).alias("registered")).where("registered is not null").distinct()
    used = ledger.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("entries"))
    unknown = used.join(registered, used["value"] == registered["registered"], "left_anti")
    for name, key in (("trimmed", lambda c: clean_text(c)), ("upper", lambda c: F.upper(clean_text(c)))):
        found = registered.groupBy(key("registered").alias(name)).agg(
            F.count("*").alias(f"{name}_found"), F.min("registered").alias(f"{name}_value"))
        unknown = unknown.withColumn(name, key("value")).join(found, name, "left")
    return unknown.select("value", "entries", F.when(F.col("trimmed_found") == 1, F.col("trimmed_value")).when(
        F.col("trimmed_found").isNull() & (F.col("upper_found") == 1), F.col("upper_value")).alias("replacement"))


def with_repaired_names(ledger: DataFrame, repairs: dict[str, DataFrame]) -> DataFrame:
    """The ledger with the replacements of each column, and ``repaired``: whether the row was changed."""
    columns, changed = ledger.columns, F.lit(False)
    for column, found in repairs.items():
        wanted = found.where("replacement is not null").select(F.col("value").alias(column), F.col("replacement").alias(f"new_{column}"))
        ledger = ledger.join(wanted, column, "left")
        changed = changed | F.col(f"new_{column}").isNotNull()
    return ledger.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in repairs else F.col(c) for c in columns], changed.alias("repaired"))


def repeated_uploads(import_rows: DataFrame) -> DataFrame:
    """Each batch with the same rows as an earlier one (batch_id), the earliest such (first_batch_id), and its rows.

    Rows are compared as two independent hashes of their texts, summed over the batch, so neither their
    order nor a batch's size matters.
    """
    texts = [part for c in UPLOAD_TEXTS for part in (F.col(c).isNull(), F.coalesce(c, F.lit("")))]
    rows = import_rows.select("row_ord", "batch_id", "uploaded_at", *[
        F.xxhash64(F.lit(seed), *texts).cast("decimal(38,0)").alias(f"hash_{seed}") for seed in (1, 2)]).distinct()
    batches = rows.groupBy("batch_id").agg(F.count("*").alias("rows"), F.min("uploaded_at").alias("uploaded_at"),
                                           *[F.sum(f"hash_{seed}").alias(f"hash_{seed}") for seed in (1, 2)])
    content = ["rows", "hash_1", "hash_2"]
    first = batches.groupBy(*content).agg(F.min(F.struct("uploaded_at", "batch_id"))["batch_id"].alias("first_batch_id"))
    return batches.join(first, content).where("batch_id <> first_batch_id").select("batch_id", "first_batch_id", "rows")
