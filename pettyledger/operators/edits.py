"""Review sessions: edited copies of filtered statements, and their replay onto the ledger.

A session shows the entries ``view_ids`` and returns an edited copy. An id of the view missing
from the copy is a deletion; a copy row with a present id overwrites that entry; any other row
is an addition (kept only with both account and category).

Replaying sessions in order (opened_at, then session_id) is done without a loop over sessions.
Per entry id, an entry is present at a session exactly when it was stored and no earlier
session deleted it. Hence every overwrite either lands on the stored entry (it comes before
the entry's first deletion) or becomes an addition, and the final value of a surviving entry is
its latest overwrite. All of this is a group-by on entry id plus joins, so sessions are
replayed in parallel, keyed by entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.dates import utc_date
from pettyledger.operators.ranking import global_rank
from pettyledger.schemas import LEDGER_COLUMNS, MONEY

FIELDS = ["entry_date", "account", "received", "category", "description", "spent"]


def session_order(sessions: DataFrame) -> DataFrame:
    """Sessions with a fixed-width ordering number: opened_at, then session_id."""
    micros = F.unix_micros("opened_at").cast("decimal(38,0)")
    shift = F.lit(str(10 ** 19)).cast("decimal(38,0)")
    offset = F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return sessions.select("session_id", "opened_at",
                           (micros * shift + F.col("session_id").cast("decimal(38,0)") + offset).alias("_ord"))


def deleted_entry_ids(sessions: DataFrame, edit_rows: DataFrame) -> DataFrame:
    """Per session, the distinct view ids that no edit row of that session carries."""
    shown = sessions.select("session_id", F.explode("view_ids").alias("entry_id")) \
                    .where(F.col("entry_id").isNotNull()).distinct()
    kept = edit_rows.where(F.col("entry_id").isNotNull()).select("session_id", "entry_id")
    return shown.join(kept, ["session_id", "entry_id"], "left_anti")


def _touched(ledger: DataFrame, edit_rows: DataFrame) -> DataFrame:
    """Ledger rows whose id some edit row carries.

    A semi join against the edit rows' ids (a small set that adaptive execution broadcasts)
    filters the ledger where it is scanned, so later joins with the edit rows never shuffle
    the whole ledger.
    """
    ids = edit_rows.where(F.col("entry_id").isNotNull()).select("entry_id").distinct()
    return ledger.join(ids, "entry_id", "left_semi")


def edit_changes(ledger: DataFrame, sessions: DataFrame, edit_rows: DataFrame) -> DataFrame:
    """Per session: rows deleted, updated, unchanged, inserted and skipped."""
    stored = _touched(ledger, edit_rows).select("entry_id", *[F.col(f).alias(f"_s_{f}") for f in FIELDS])
    rows = edit_rows.join(stored.withColumn("_known", F.lit(True)), "entry_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_s_{f}"))
    complete = F.col("account").isNotNull() & F.col("category").isNotNull()
    per = rows.groupBy("session_id").agg(
        F.count_if(known & ~same).cast("long").alias("updated"),
        F.count_if(known & same).cast("long").alias("unchanged"),
        F.count_if(~known & complete).cast("long").alias("inserted"),
        F.count_if(~known & ~complete).cast("long").alias("skipped"))
    deleted = deleted_entry_ids(sessions, edit_rows).groupBy("session_id") \
        .agg(F.count(F.lit(1)).alias("deleted"))
    out = (sessions.select("session_id").join(deleted, "session_id", "left").join(per, "session_id", "left"))
    return out.select("session_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ["deleted", "updated", "unchanged", "inserted", "skipped"]])


def replay_sessions(ledger: DataFrame, sessions: DataFrame, edit_rows: DataFrame) -> DataFrame:
    """Apply all sessions in order; returns the edited ledger.

    ``recorded_at`` is kept if the ledger has it; added rows get the time their session was opened.
    Each edit row is first completed: a null date becomes the UTC date of its session's opening,
    null amounts 0 and a null description ''. Added rows get ids above every id in use.
    """
    keyed_at = [c for c in ledger.columns if c == "recorded_at"]
    ordered = session_order(sessions)
    edits = (edit_rows.join(ordered, "session_id", "inner")
             .select("session_id", "_ord", "entry_id", F.col("opened_at").alias("recorded_at"),
                     F.coalesce("entry_date", utc_date("opened_at")).alias("entry_date"),
                     "account",
                     F.coalesce("received", F.lit(0)).cast(MONEY).alias("received"),
                     "category",
                     F.coalesce("description", F.lit("")).alias("description"),
                     F.coalesce("spent", F.lit(0)).cast(MONEY).alias("spent")))
    deletions = deleted_entry_ids(sessions, edit_rows).join(ordered, "session_id", "inner")
    first_delete = deletions.groupBy("entry_id").agg(F.min("_ord").alias("_del"))
    stored_ids = _touched(ledger, edit_rows).select("entry_id", F.lit(True).alias("_stored"))
    with_id = (edits.where(F.col("entry_id").isNotNull())
               .join(first_delete, "entry_id", "left").join(stored_ids, "entry_id", "left"))
    lands = F.coalesce(F.col("_stored"), F.lit(False)) & (F.col("_del").isNull() | (F.col("_ord") < F.col("_del")))
    overwrites = with_id.where(lands)
    latest = (overwrites.groupBy("entry_id")
              .agg(F.max_by(F.struct(*FIELDS), F.struct("_ord", *FIELDS)).alias("_v")))
    survivors = ledger.select(*LEDGER_COLUMNS, *keyed_at).join(first_delete, "entry_id", "left_anti")
    kept = (survivors.join(latest, "entry_id", "left")
            .select("entry_id", *[F.when(F.col("_v").isNotNull(), F.col(f"_v.{f}")).otherwise(F.col(f)).alias(f)
                                  for f in FIELDS], *keyed_at))
    additions = (edits.where(F.col("entry_id").isNull())
                 .unionByName(with_id.where(~lands).select(*edits.columns))
                 .where(F.col("account").isNotNull() & F.col("category").isNotNull()))
    used = (ledger.select(F.max("entry_id").alias("m"))
            .unionByName(edit_rows.select(F.max("entry_id").alias("m")))
            .unionByName(sessions.select(F.max(F.array_max("view_ids")).alias("m")))
            .agg(F.coalesce(F.max("m"), F.lit(0)).alias("_base")))
    numbered = global_rank(additions, [F.asc("_ord"), *[F.asc_nulls_first(c) for c in ["entry_id", *FIELDS]]],
                           rank_col="_n")
    added = (numbered.crossJoin(F.broadcast(used))
             .select((F.col("_base") + F.col("_n")).alias("entry_id"), *FIELDS, *keyed_at))
    return kept.unionByName(added).select(*LEDGER_COLUMNS, *keyed_at)
