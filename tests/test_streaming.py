"""Streams on small hand-made inputs: restarts and re-delivered rows give the batch result."""

import datetime as dt
import os

from pettyledger.operators import imports as imp
from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.streaming import balances as sb
from pettyledger.streaming import imports as si
from pettyledger.streaming import reconcile as sr
from tests.compare import rows_of
from tests.helpers import EDGE_ROWS, ledger_df
from tests.test_imports_edits import import_df
from tests.test_reconcile_golden import GSTIN, books_df, portal_df


def _dirs(tmp_path, *names):
    return [os.path.join(str(tmp_path), n) for n in names]


def test_balance_stream_survives_restarts(spark, tmp_path):
    landing, state, ckpt = _dirs(tmp_path, "landing", "state", "ckpt")
    book = ledger_df(spark, EDGE_ROWS)
    book.where("entry_id <= 4").write.parquet(landing)
    sb.start(spark, landing, state, ckpt, files_per_trigger=1)
    book.where("entry_id > 4").write.mode("append").parquet(landing)
    sb.start(spark, landing, state, ckpt, files_per_trigger=1)
    assert rows_of(sb.current_totals(spark, state).collect()) == rows_of(sb.running_totals(book).collect())


def test_import_stream_ignores_a_batch_delivered_again(spark, tmp_path):
    landing, state, ckpt = _dirs(tmp_path, "landing", "state", "ckpt")
    t1 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    first = import_df(spark, [("2026-01-05", "asha", "0", "Travel", "taxi", "120")], 1, t1)
    bad = import_df(spark, [("2026-01-05", "asha", "abc", "Travel", "taxi", "1")], 2, t2)
    second = import_df(spark, [("2026-01-05", "asha", "0", "Travel", "taxi", "999"),
                               ("2026-04-09", "esha", "0", "Courier", "", "5")], 3, t2)
    first.write.parquet(landing)
    si.start(spark, landing, state, ckpt)
    bad.unionByName(second).write.mode("append").parquet(landing)
    first.write.mode("append").parquet(landing)
    si.start(spark, landing, state, ckpt)
    book = ledger_df(spark, EDGE_ROWS)
    all_rows = first.unionByName(bad).unionByName(second)
    streamed = si.merged_ledger(spark, book, all_rows, state)
    normalized = imp.normalize_rows(all_rows)
    batch = imp.merge_import(imp.consolidated_ledger_keys(book), imp.latest_batch_values(normalized),
                             imp.id_bounds(book, all_rows))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    assert [r.spent for r in streamed.collect() if r.entry_id == 2][0] == 999


def test_incremental_reconciliation_counts_a_copied_line_once(spark, tmp_path):
    books_in, portal_in, state, ckpt = _dirs(tmp_path, "books", "portal", "state", "ckpt")
    b1 = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", "60", "0", "0", None)])
    b2 = books_df(spark, [(2, "INV-1", GSTIN, "2026-04-02", "40", "0", "0", None),
                          (3, "INV-9", GSTIN, "2026-04-02", "7", "0", "0", None)])
    p1 = portal_df(spark, [(1, "INV-1", GSTIN, "03-04-2026", "100.00", "0.00", "0.00")])
    b1.write.parquet(books_in)
    p1.write.parquet(portal_in)
    sr.start(spark, books_in, portal_in, state, ckpt)
    b2.write.mode("append").parquet(books_in)
    b1.write.mode("append").parquet(books_in)
    sr.start(spark, books_in, portal_in, state, ckpt)
    got = rows_of(sr.current_result(spark, state).collect())
    all_books = b1.unionByName(b2)
    want = rec.reconcile(inv.consolidated_books(all_books), inv.consolidated_portal(p1)).select(*rec.RECON_COLUMNS)
    assert got == rows_of(want.collect())
    assert {r.status for r in want.collect()} == {"matched", "missing_in_portal"}


def test_incremental_reconciliation_keeps_no_state_that_grows_with_the_lines(spark, tmp_path):
    books_in, portal_in, state, ckpt = _dirs(tmp_path, "books", "portal", "state", "ckpt")
    line = books_df(spark, [(1, "INV-1", GSTIN, "2026-04-03", "60", "0", "0", None), (2, None, None, None, "5", "0", "0", None)])
    line.unionByName(line).write.parquet(books_in)
    portal_df(spark, [(1, None, None, "03-04-2026", "1.00", "0.00", "0.00")]).write.parquet(portal_in)
    sr.start(spark, books_in, portal_in, state, ckpt)
    line.write.mode("append").parquet(books_in)
    sr.start(spark, books_in, portal_in, state, ckpt)
    assert sorted(r.book_igst for r in sr.current_result(spark, state).collect() if r.book_igst) == [5, 60]
    assert not os.path.exists(os.path.join(ckpt, "state"))
