"""Bulk import upsert and review-session replay on the edge ledger."""

import datetime as dt

from pyspark.sql import functions as F

from pettyledger.operators import edits as ed
from pettyledger.operators import imports as imp
from pettyledger.schemas import EDIT_ROWS, EDIT_SESSIONS, IMPORT_ROWS
from tests.helpers import EDGE_ROWS, d, ledger_df, money

UPLOAD = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def import_df(spark, rows, batch_id=1, uploaded=UPLOAD):
    data = [(batch_id * 1000 + i, batch_id, "upload.xlsx", i + 2, *r, uploaded) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, IMPORT_ROWS)


def merged(spark, ledger_rows, import_rows):
    normalized = imp.normalize_rows(import_rows)
    book = ledger_df(spark, ledger_rows)
    return imp.merge_import(imp.consolidated_ledger_keys(book), imp.latest_batch_values(normalized),
                            imp.id_bounds(book, import_rows))


def test_matching_keys_replace_amounts_and_collapse_untouched_rows(spark):
    rows = [("2026-01-05", "asha", "0", "Travel", "taxi", "120"),
            ("05/01/2026", " asha ", "", "Travel", "taxi", "130")]
    out = {r.entry_id: r for r in merged(spark, EDGE_ROWS, import_df(spark, rows)).collect()}
    assert out[2].spent == money(250)
    assert out[6].spent == money(600) and 7 not in out
    assert out[5].description == "" and out[5].received == money(400)
    assert len(out) == 7


def test_new_key_is_inserted_with_an_unused_id(spark):
    rows = [("2026-04-02", "esha", "0", "Courier", "", "80"), ("2026-04-02", None, "0", "Courier", "x", "5")]
    out = merged(spark, EDGE_ROWS, import_df(spark, rows)).collect()
    new = [r for r in out if r.category == "Courier"]
    assert len(new) == 2 and all(r.entry_id > 8 for r in new) and len({r.entry_id for r in new}) == 2
    assert any(r.account is None for r in new)


def test_bad_batches_are_rejected_whole(spark):
    good = import_df(spark, [("2026-04-02", "asha", "1", "Travel", "a", "2")], batch_id=1)
    bad = import_df(spark, [("2026-04-02", "asha", "abc", "Travel", "b", "2"),
                            ("31/02/2024", "asha", "1", "Travel", "c", "2"),
                            ("2026-04-02", "asha", "1,250.00", "Travel", "d", "2")], batch_id=2)
    verdicts = {r.batch_id: r for r in imp.validate_batches(good.unionByName(bad)).collect()}
    assert verdicts[1].status == "accepted"
    assert verdicts[2].status == "rejected" and verdicts[2].bad_rows == 3 and verdicts[2].first_bad_row == 2
    assert imp.normalize_rows(good.unionByName(bad)).select("batch_id").distinct().collect()[0][0] == 1


def test_importing_the_same_batch_twice_changes_nothing(spark):
    rows = [("2026-01-05", "asha", "0", "Travel", "taxi", "120")]
    once = merged(spark, EDGE_ROWS, import_df(spark, rows, 1))
    twice = merged(spark, EDGE_ROWS, import_df(spark, rows, 1).unionByName(import_df(spark, rows, 2)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _sessions(spark, sessions, edits):
    s = spark.createDataFrame([(sid, at, "clerk", ids) for sid, at, ids in sessions], EDIT_SESSIONS)
    e = spark.createDataFrame([(sid, eid, d(dt_), a, money(r), c, desc, money(sp))
                               for sid, eid, dt_, a, r, c, desc, sp in edits], EDIT_ROWS)
    return s, e


def test_deleting_one_row_keeps_the_others(spark):
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    sessions, edits = _sessions(spark, [(1, at, list(range(1, 9)))], [(1, *r) for r in EDGE_ROWS[1:]])
    out = ed.replay_sessions(ledger_df(spark, EDGE_ROWS), sessions, edits)
    assert sorted(r.entry_id for r in out.collect()) == list(range(2, 9))
    assert [r.entry_id for r in ed.deleted_entry_ids(sessions, edits).collect()] == [1]


def test_added_rows_default_the_date_and_skip_incomplete_ones(spark):
    at = dt.datetime(2026, 5, 1, 23, 30, tzinfo=dt.timezone.utc)
    sessions, edits = _sessions(spark, [(1, at, [2])], [
        (1, 2, "2026-01-05", "asha", 0, "Travel", "taxi", 999),
        (1, None, None, "asha", None, "Travel", None, 10),
        (1, None, "2026-05-01", "asha", 0, None, "no category", 10)])
    out = ed.replay_sessions(ledger_df(spark, EDGE_ROWS), sessions, edits)
    assert out.where(F.col("entry_id") == 2).first().spent == money(999)
    added = out.where(F.col("entry_id") > 8).collect()
    assert len(added) == 1 and added[0].entry_date == d("2026-05-01") and added[0].description == ""
    counts = ed.edit_changes(ledger_df(spark, EDGE_ROWS), sessions, edits).first()
    assert (counts.deleted, counts.updated, counts.unchanged, counts.inserted, counts.skipped) == (0, 1, 0, 1, 1)


def test_later_sessions_see_earlier_deletions(spark):
    t1 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc)
    sessions, edits = _sessions(spark, [(1, t1, [3]), (2, t2, [3])], [
        (2, 3, "2026-02-10", "asha", 500, "Repairs", "top-up again", 50)])
    out = ed.replay_sessions(ledger_df(spark, EDGE_ROWS), sessions, edits).collect()
    assert 3 not in {r.entry_id for r in out}
    assert any(r.description == "top-up again" and r.entry_id > 8 for r in out)


def test_rejected_batches_are_quarantined_with_reasons(spark):
    good = import_df(spark, [("2026-04-02", "asha", "1", "Travel", "a", "2")], batch_id=1)
    bad = import_df(spark, [("2026-04-02", "asha", "abc", "Travel", "b", "2"),
                            ("2026-04-03", "asha", "1", "Travel", "c", "2")], batch_id=2)
    rows = good.unionByName(bad)
    quarantined = imp.quarantined_rows(rows, imp.validate_batches(rows)).collect()
    assert {r.batch_id for r in quarantined} == {2} and len(quarantined) == 2
    assert sorted(str(r.reason) for r in quarantined) == ["None", "unreadable received amount"]
