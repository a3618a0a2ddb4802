"""Bulk import of uploaded voucher sheets: validation, typing, consolidation and upsert.

An uploaded sheet (a batch) is accepted or rejected whole. Accepted rows are typed, then both
the stored ledger and each batch are consolidated on the ledger key (entry_date, account,
category, description) with amounts summed. Batches apply in order of upload time, then
batch id: on a key held by the ledger the last batch's sums *replace* the stored ones (even by
0); keys only the batches hold are inserted. Keys compare null-safely, and a null description
counts as the empty string on both sides.

Scale notes: every step is a hash aggregate or an equi-join on the key. The "last batch" per
key is a ``max_by`` over a fixed-width ordering number (upload instant and batch id packed into
one decimal), so it runs as a hash aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.amounts import is_numeral, parse_money
from pettyledger.functions.dates import parse_date_text
from pettyledger.functions.text import clean_text, null_if_blank
from pettyledger.operators.ranking import global_rank
from pettyledger.schemas import MONEY, MONEY_SUM

# Null-free encoding of the key: each nullable part becomes (value or a filler, is-null flag).
# Grouping and joining on the encoding equals grouping and joining null-safely on the key,
# and because the join keys are exactly the grouping columns, the upsert's join reuses the
# aggregates' partitioning instead of shuffling both sides again.
_FILLERS = {"entry_date": ("0001-01-01", "date"), "account": ("", "string"), "category": ("", "string")}
ENCODED_KEY = ["_k_date", "_n_date", "_k_account", "_n_account", "_k_category", "_n_category", "description"]


def encode_key(df: DataFrame) -> DataFrame:
    """Add the encoded key columns (``description`` must already be non-null)."""
    cols = {}
    for part, short in (("entry_date", "date"), ("account", "account"), ("category", "category")):
        filler, dtype = _FILLERS[part]
        cols[f"_k_{short}"] = F.coalesce(F.col(part), F.lit(filler).cast(dtype))
        cols[f"_n_{short}"] = F.col(part).isNull()
    return df.withColumns(cols)


def decode_key() -> list[Column]:
    """The key's columns rebuilt from the encoding."""
    return [F.when(~F.col("_n_date"), F.col("_k_date")).alias("entry_date"),
            F.when(~F.col("_n_account"), F.col("_k_account")).alias("account"),
            F.when(~F.col("_n_category"), F.col("_k_category")).alias("category"),
            F.col("description")]
ACCEPTED = "accepted"
REJECTED = "rejected"


def _trimmed_rows(import_rows: DataFrame) -> DataFrame:
    """Distinct import rows (a repeated row_ord is one row) with trimmed texts."""
    texts = ["date_text", "name", "received_text", "category", "description", "spent_text"]
    return (import_rows.distinct()
            .select("row_ord", "batch_id", "upload_file", "row_no", "uploaded_at",
                    *[clean_text(c).alias(c) for c in texts]))


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) == ""


def row_problems(trimmed: DataFrame) -> DataFrame:
    """Add ``reason``: why a trimmed import row is unreadable, or null when it is fine."""
    bad_date = ~_blank("date_text") & parse_date_text("date_text", trimmed=True).isNull()
    bad_received = ~_blank("received_text") & ~is_numeral("received_text", trimmed=True)
    bad_spent = ~_blank("spent_text") & ~is_numeral("spent_text", trimmed=True)
    def too_large(text: str) -> Column:
        return ~_blank(text) & is_numeral(text, trimmed=True) & parse_money(text, MONEY, trimmed=True).isNull()

    reason = F.concat_ws("; ",
                         F.when(bad_date, F.lit("unreadable date")),
                         F.when(bad_received, F.lit("unreadable received amount")),
                         F.when(bad_spent, F.lit("unreadable spent amount")),
                         F.when(too_large("received_text"), F.lit("received amount too large")),
                         F.when(too_large("spent_text"), F.lit("spent amount too large")))
    return trimmed.withColumn("reason", null_if_blank(reason))


def validate_batches(import_rows: DataFrame) -> DataFrame:
    """One row per batch: accepted or rejected, with its row and bad-row counts."""
    checked = row_problems(_trimmed_rows(import_rows))
    bad = F.col("reason").isNotNull()
    return (checked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(bad).cast("long").alias("bad_rows"),
                 F.min(F.when(bad, F.col("row_no"))).cast("int").alias("first_bad_row"))
            .select("batch_id",
                    F.when(F.col("bad_rows") > 0, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"),
                    "rows", "bad_rows", "first_bad_row"))


def quarantined_rows(import_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Every row of a rejected batch, with the reason its own row failed (null if it did not)."""
    rejected = batches.where(F.col("status") == REJECTED).select("batch_id")
    return row_problems(_trimmed_rows(import_rows)).join(rejected, "batch_id", "left_semi")


def normalize_rows(import_rows: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Typed rows of accepted batches, one per distinct row_ord.

    Dates are read in the accepted layouts (time dropped; blank gives null), names and
    categories are trimmed with case kept (blank gives null), a null description becomes '',
    and amounts are rounded half-even to two places (blank gives 0.00).
    """
    batches = validate_batches(import_rows) if batches is None else batches
    accepted = batches.where(F.col("status") == ACCEPTED).select("batch_id")
    rows = _trimmed_rows(import_rows).join(accepted, "batch_id", "left_semi")
    return rows.select(
        "row_ord", "batch_id",
        parse_date_text("date_text", trimmed=True).alias("entry_date"),
        null_if_blank(F.col("name")).alias("account"),
        parse_money("received_text", MONEY, trimmed=True).alias("received"),
        null_if_blank(F.col("category")).alias("category"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        parse_money("spent_text", MONEY, trimmed=True).alias("spent"),
        "uploaded_at")


def consolidated_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Consolidated ledger grouped by the encoded key (see ``encode_key``).

    If the ledger has ``recorded_at``, a key gets the time of its last keyed row.
    """
    keyed_at = [F.max("recorded_at").alias("recorded_at")] if "recorded_at" in ledger.columns else []
    keyed = encode_key(ledger.withColumn("description", F.coalesce("description", F.lit(""))))
    return (keyed.groupBy(*ENCODED_KEY)
            .agg(F.min("entry_id").alias("entry_id"),
                 F.sum(F.coalesce("received", F.lit(0))).cast(MONEY_SUM).alias("received"),
                 F.sum(F.coalesce("spent", F.lit(0))).cast(MONEY_SUM).alias("spent"), *keyed_at))


def consolidate_entries(ledger: DataFrame) -> DataFrame:
    """One row per ledger key: amounts summed (null as 0), the smallest id kept."""
    return consolidated_ledger_keys(ledger).select("entry_id", *decode_key(), "received", "spent")


def _batch_order(uploaded_at: Column, batch_id: Column) -> Column:
    """A single fixed-width number ordering batches by upload instant, then batch id."""
    micros = F.unix_micros(uploaded_at).cast("decimal(38,0)")
    shift = F.lit(str(10 ** 19)).cast("decimal(38,0)")
    offset = F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return micros * shift + (batch_id.cast("decimal(38,0)") + offset)


def latest_batch_values(normalized: DataFrame) -> DataFrame:
    """Per key held by an accepted batch (encoded key): the last applied batch's sums and the
    first and last batch holding it."""
    per_batch = (encode_key(normalized).groupBy("batch_id", *ENCODED_KEY)
                 .agg(F.sum("received").alias("received"), F.sum("spent").alias("spent"),
                      F.min("uploaded_at").alias("uploaded_at"), F.min("row_ord").alias("first_row")))
    return latest_of_batches(per_batch)


def latest_of_batches(per_batch: DataFrame) -> DataFrame:
    """Reduce per-(batch, encoded key) sums to the last applied batch per key."""
    ordered = per_batch.withColumn("_ord", _batch_order(F.col("uploaded_at"), F.col("batch_id")))
    return (ordered.groupBy(*ENCODED_KEY)
            .agg(F.max_by("received", "_ord").cast(MONEY_SUM).alias("received"),
                 F.max_by("spent", "_ord").cast(MONEY_SUM).alias("spent"),
                 F.max_by("batch_id", "_ord").alias("last_batch_id"),
                 F.min_by("batch_id", "_ord").alias("first_batch_id"),
                 F.min("first_row").alias("first_row"), F.max("uploaded_at").alias("recorded_at")))


def import_updates(ledger_keys: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored keys a batch replaces: old and new sums and the batch that wins."""
    joined = ledger_keys.alias("l").join(latest.alias("b"), ENCODED_KEY, "inner")
    return joined.select(*decode_key(),
                         F.col("l.received").alias("old_received"), F.col("l.spent").alias("old_spent"),
                         F.col("b.received").alias("new_received"), F.col("b.spent").alias("new_spent"),
                         F.col("b.last_batch_id").alias("batch_id"))


def import_inserts(ledger_keys: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys only the batches hold, with the last batch's sums and the first and last batch."""
    fresh = latest.join(ledger_keys.select(*ENCODED_KEY), ENCODED_KEY, "left_anti")
    return fresh.select(*decode_key(), "received", "spent", "first_batch_id", "last_batch_id")


def id_bounds(ledger: DataFrame, import_rows: DataFrame) -> DataFrame:
    """One row: the ledger's largest id and the smallest import row_ord (one-column scans)."""
    return (ledger.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("_max_id"))
            .crossJoin(import_rows.agg(F.min("row_ord").alias("_min_row"))))


def merge_import(ledger_keys: DataFrame, latest: DataFrame, bounds: DataFrame) -> DataFrame:
    """The upserted, consolidated ledger: one row per key of the ledger or of any batch.

    A stored key keeps its consolidated id; a new key gets the ledger's largest id plus one
    plus its first import row's distance from the smallest import row, which is unique (each
    import row belongs to one key) and above every stored id. ``recorded_at`` is kept if the ledger has
    it; a key that a batch holds gets the time of the batch that wins.
    """
    keyed_at = [F.coalesce("b.recorded_at", "l.recorded_at").alias("recorded_at")] if "recorded_at" in ledger_keys.columns else []
    joined = (ledger_keys.alias("l").join(latest.alias("b"), ENCODED_KEY, "full_outer")
              .crossJoin(F.broadcast(bounds)))
    new_id = F.col("_max_id") + 1 + F.col("b.first_row") - F.col("_min_row")
    from_batch = F.col("b.first_row").isNotNull()
    return joined.select(
        F.coalesce(F.col("l.entry_id"), new_id).alias("entry_id"),
        *decode_key(),
        F.when(from_batch, F.col("b.received")).otherwise(F.col("l.received")).cast(MONEY_SUM).alias("received"),
        F.when(from_batch, F.col("b.spent")).otherwise(F.col("l.spent")).cast(MONEY_SUM).alias("spent"), *keyed_at)


def merge_into_single_keys(ledger: DataFrame, latest: DataFrame, bounds: DataFrame) -> DataFrame:
    """``merge_import`` for a ledger (with ``recorded_at``) that already has one row per key.

    Only rows whose key may be in a batch, by its hash, are joined. All others stay as they are, and
    aren't shuffled if the batches' hashes are few enough to be broadcast.
    """
    keyed = encode_key(ledger.withColumn("description", F.coalesce("description", F.lit("")))).select(
        *ENCODED_KEY, "entry_id", "received", "spent", "recorded_at", F.xxhash64(*ENCODED_KEY).alias("_hash"))
    hashes = latest.select(F.xxhash64(*ENCODED_KEY).alias("_hash"))
    merged = merge_import(keyed.join(hashes, "_hash", "left_semi").drop("_hash"), latest, bounds)
    others = keyed.join(hashes, "_hash", "left_anti").select(
        "entry_id", *decode_key(), F.col("received").cast(MONEY_SUM), F.col("spent").cast(MONEY_SUM), "recorded_at")
    return merged.unionByName(others)


def assign_entry_ids(normalized: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored ids for incoming rows: the ledger's largest id plus each row's rank by row_ord."""
    max_id = ledger.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("_max_id"))
    ranked = global_rank(normalized, [F.asc("row_ord")], rank_col="_rank")
    return (ranked.crossJoin(F.broadcast(max_id))
            .withColumn("entry_id", F.col("_max_id") + F.col("_rank"))
            .drop("_max_id", "_rank"))


def registered_only(rows: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows whose account and category are both in the master lists, compared exactly."""
    return (rows.join(accounts.select("account").distinct(), "account", "left_semi")
                .join(categories.select("category").distinct(), "category", "left_semi"))


def sync_masters(merged: DataFrame, accounts: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Masters extended by every non-null, non-empty account and category of the merged ledger."""
    new_accounts = (accounts.select("account")
                    .unionByName(merged.select("account").where(F.col("account") != ""))
                    .where(F.col("account").isNotNull()).distinct())
    new_categories = (categories.select("category")
                      .unionByName(merged.select("category").where(F.col("category") != ""))
                      .where(F.col("category").isNotNull()).distinct())
    return new_accounts, new_categories


def batch_audit(batches: DataFrame, normalized: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Per upload batch: its verdict, the keys it held, and of those the keys where it is the
    last applied batch, split into replaced (the ledger had the key) and inserted (new)."""
    per_batch = encode_key(normalized).groupBy("batch_id", *ENCODED_KEY).agg(
        F.min("uploaded_at").alias("uploaded_at"), F.min("row_ord").alias("first_row"),
        F.sum("received").alias("received"), F.sum("spent").alias("spent"))
    latest = latest_of_batches(per_batch)
    stored = ledger_keys.select(*ENCODED_KEY).withColumn("_stored", F.lit(True))
    won = (latest.join(stored, ENCODED_KEY, "left")
           .groupBy(F.col("last_batch_id").alias("batch_id"))
           .agg(F.count(F.lit(1)).alias("keys_won"),
                F.count_if(F.col("_stored").isNotNull()).cast("long").alias("keys_replaced"),
                F.count_if(F.col("_stored").isNull()).cast("long").alias("keys_inserted")))
    held = per_batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("keys_held"))
    out = batches.join(held, "batch_id", "left").join(won, "batch_id", "left")
    return out.select("batch_id", "status", "rows", "bad_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["keys_held", "keys_won", "keys_replaced", "keys_inserted"]])
