"""Review-session jobs over ``ledger_entries``, ``edit_sessions`` and ``edit_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pettyledger.operators import edits as ed
from pettyledger.plans.ledger import accounts, categories, dated_ledger, ledger
from pettyledger.schemas import LEDGER_COLUMNS
from pettyledger.session import new_output_dir
from pettyledger.sources.book import store_book
from pettyledger.sources.tables import read_table


def _sessions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "edit_sessions"), read_table(spark, base_dir, "edit_rows")


def deleted_entry_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ed.deleted_entry_ids(*_sessions(spark, base_dir))


def edit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ed.edit_changes(ledger(spark, base_dir), *_sessions(spark, base_dir))


def run_replay(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Replay every session onto the ledger and store the edited book under ``out_dir``."""
    edited = ed.replay_sessions(dated_ledger(spark, base_dir), *_sessions(spark, base_dir))
    masters = accounts(spark, base_dir), categories(spark, base_dir)
    return store_book(spark, out_dir, edited, lambda _: masters).select(*LEDGER_COLUMNS)


def replay_edit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_replay(spark, base_dir, new_output_dir(spark, "replay_edit_sessions"))


# ---------------------------------------------------------------------------------------------
# Plain-SQL statements of the session results (DuckDB dialect, tables registered as views).

DELETED_ENTRY_IDS_SQL = """
SELECT DISTINCT s.session_id, v.entry_id
FROM edit_sessions s, unnest(s.view_ids) AS v(entry_id)
WHERE v.entry_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM edit_rows e WHERE e.session_id = s.session_id AND e.entry_id = v.entry_id)
"""

EDIT_CHANGES_SQL = f"""
WITH del AS (SELECT session_id, count(*) AS n FROM ({DELETED_ENTRY_IDS_SQL}) GROUP BY 1),
rows AS (
  SELECT e.*, l.entry_id IS NOT NULL AS known,
         e.entry_date IS NOT DISTINCT FROM l.entry_date AND e.account IS NOT DISTINCT FROM l.account
         AND e.received IS NOT DISTINCT FROM l.received AND e.category IS NOT DISTINCT FROM l.category
         AND e.description IS NOT DISTINCT FROM l.description AND e.spent IS NOT DISTINCT FROM l.spent AS same
  FROM edit_rows e LEFT JOIN ledger_entries l ON l.entry_id = e.entry_id
), per AS (
  SELECT session_id,
         count(*) FILTER (WHERE known AND NOT same) AS updated,
         count(*) FILTER (WHERE known AND same) AS unchanged,
         count(*) FILTER (WHERE NOT known AND account IS NOT NULL AND category IS NOT NULL) AS inserted,
         count(*) FILTER (WHERE NOT known AND (account IS NULL OR category IS NULL)) AS skipped
  FROM rows GROUP BY 1
)
SELECT s.session_id, CAST(coalesce(del.n, 0) AS BIGINT) AS deleted, CAST(coalesce(per.updated, 0) AS BIGINT) AS updated,
       CAST(coalesce(per.unchanged, 0) AS BIGINT) AS unchanged, CAST(coalesce(per.inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(per.skipped, 0) AS BIGINT) AS skipped
FROM edit_sessions s LEFT JOIN del ON del.session_id = s.session_id LEFT JOIN per ON per.session_id = s.session_id
"""
