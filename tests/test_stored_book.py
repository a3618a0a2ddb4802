"""Books that one job stores and the next one loads."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from pettyledger.operators import imports as imp
from pettyledger.operators.scope import Scope
from pettyledger.plans import edits, ledger
from pettyledger.schemas import EDIT_ROWS, EDIT_SESSIONS, IMPORT_ROWS, LEDGER_ENTRIES
from tests.compare import rows_of

UTC = dt.timezone.utc


def voucher(entry_id, date, account, received, spent, category="Travel", description="x", keyed=None):
    amounts = (None if v is None else Decimal(v) for v in (received, spent))
    received, spent = amounts
    return (entry_id, date and dt.date.fromisoformat(date), account, received, category, description, spent,
            keyed or dt.datetime(2025, 1, 5, tzinfo=UTC))


def upload(row, batch, at, date, name, received, spent):
    return (row, batch, f"{batch}.xlsx", row, date, name, received, "Travel", "x", spent, at)


@pytest.fixture
def tables(spark, tmp_path):
    """A made-up ledger with uploads of two months, and one review session."""
    folder = tmp_path / "tables"
    rows = [voucher(1, "2024-03-01", "Ann", "500", None), voucher(2, "2025-03-01", "Ann", None, "20"),
            voucher(3, None, None, "1", "1"), voucher(4, "2025-03-01", "Ann", None, "5")]
    first, second = dt.datetime(2025, 4, 30, 23, tzinfo=UTC), dt.datetime(2025, 5, 2, tzinfo=UTC)
    uploads = [upload(1, 10, first, "2025-03-01", "Ann", "", "30"), upload(2, 10, first, "2025-04-09", "Ben", "7.005", ""),
               upload(3, 11, second, "2025-04-09", "Ben", "9", "0.01499999999999"), upload(4, 12, second, "nonsense", "Cat", "1", "")]
    sessions = [(1, second, "ann", [1, 2])]
    edited = [(1, 1, dt.date(2024, 3, 1), "Ann", Decimal("450"), "Travel", "x", None),
              (1, None, None, "Dan", None, "Travel", None, Decimal("3"))]
    for name, data, schema in (("ledger_entries", rows, LEDGER_ENTRIES), ("import_rows", uploads, IMPORT_ROWS),
                               ("edit_sessions", sessions, EDIT_SESSIONS), ("edit_rows", edited, EDIT_ROWS)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("Ann",), ("Eve",)], "account string").write.parquet(f"{folder}/account_master.parquet")
    return str(folder)


def with_uploads(spark, tables, book):
    """Put the uploads and edits beside a stored book."""
    for name in ("import_rows", "edit_sessions", "edit_rows"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{book}/{name}.parquet")


def test_a_job_that_did_not_finish_leaves_no_book(spark, tables, tmp_path):
    out = str(tmp_path / "book")
    ledger.write_book(spark, tables, out)
    unfinished = str(tmp_path / "unfinished")
    os.makedirs(unfinished)
    for name in ("ledger_entries", "account_master", "category_master"):
        os.symlink(f"{out}/{name}", f"{unfinished}/{name}")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ledger.load_book(spark, unfinished)


def test_scoped_reports_read_only_their_years(spark, tables, tmp_path):
    out = str(tmp_path / "book")
    ledger.write_book(spark, tables, out)
    found = ledger.account_statement(spark, out, Scope(years=(2024,)))
    assert [r.entry_id for r in found.collect()] == [1]
    entries = ledger.scope_entries(spark, out, Scope(years=(2024,)))
    assert [r.entry_id for r in entries.collect()] == [1] and "PartitionFilters: [isnotnull(year" in entries._jdf.queryExecution().toString()


def test_an_empty_ledger_is_stored_and_loaded(spark, tables, tmp_path):
    empty, out = str(tmp_path / "empty"), str(tmp_path / "out")
    spark.createDataFrame([], LEDGER_ENTRIES).write.parquet(f"{empty}/ledger_entries.parquet")
    ledger.write_book(spark, empty, out)
    assert ledger.load_book(spark, out).collect() == [] and ledger.accounts(spark, out).collect() == []


def test_an_import_into_single_keys_joins_only_the_keys_that_it_holds(spark):
    ledger_rows = spark.createDataFrame([voucher(i, None if i == 3 else "2025-03-01", f"a{i}", "1", "2") for i in range(1, 6)], LEDGER_ENTRIES)
    at = dt.datetime(2025, 4, 30, tzinfo=UTC)
    uploads = spark.createDataFrame([upload(1, 10, at, "2025-03-01", "a2", "", "30"), upload(2, 10, at, "", "a3", "7", ""),
                                     upload(3, 10, at, "2025-03-01", "new", "9", "")], IMPORT_ROWS)
    latest, bounds = imp.latest_batch_values(imp.normalize_rows(uploads)), imp.id_bounds(ledger_rows, uploads)
    found = imp.merge_into_single_keys(ledger_rows, latest, bounds)
    whole = imp.merge_import(imp.consolidated_ledger_keys(ledger_rows), latest, bounds)
    assert rows_of(found.collect()) == rows_of(whole.select(found.columns).collect())
    assert found.count() == 6
