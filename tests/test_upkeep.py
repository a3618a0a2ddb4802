"""Year-end closing, name repairs and repeated uploads, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from pettyledger.plans import ledger, upkeep
from pettyledger.operators import balances
from pettyledger.operators.upkeep import UPLOAD_TEXTS
from pettyledger.schemas import IMPORT_ROWS
from tests.compare import rows_of
from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closing_a_year_keeps_later_balances(spark, data_root, tmp_path, folder):
    base, day, out = data_folder(data_root, folder), dt.date(2025, 3, 31), str(tmp_path / "out")
    old = ledger.ledger(spark, base).collect()
    new = upkeep.run_year_end(spark, base, day, out).collect()
    want = defaultdict(int)
    for r in old:
        if r.entry_date and r.entry_date <= day:
            want[r.account] += (r.received or 0) - (r.spent or 0)
    opening = [r for r in new if r.entry_date == day]
    assert {r.account: r.received - r.spent for r in opening} == want and len(opening) == len(want)
    assert all(min(r.received, r.spent) == 0 and r.category is None and r.description == "Opening Balance" for r in opening)
    assert len({r.entry_id for r in new}) == len(new) == len(opening) + sum(not r.entry_date or r.entry_date > day for r in old)
    assert ledger.ledger(spark, f"{out}/archive").count() + len(new) - len(opening) == len(old)
    later = [rows_of(balances.monthly_account_balances(ledger.ledger(spark, b)).where("month > '2025-03'").collect())
             for b in (base, f"{out}/book")]
    assert later[0] == later[1]
    again = upkeep.run_year_end(spark, f"{out}/book", day, str(tmp_path / "again"))
    assert rows_of(again.drop("entry_id").collect()) == rows_of([r[1:] for r in new])


def test_names_are_repaired_only_where_one_registered_name_fits(spark, tmp_path):
    names = ["Ann", " Ann ", "ANN", "cash-desk", "CASH-DESK", "\tCash-Desk", "bob ", "Bob", None, "Unknown"]
    base = str(tmp_path / "in")
    spark.createDataFrame([(i, None, n, None, "Travel " if i else "travel", None, None, None) for i, n in enumerate(names)],
                          ledger.read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "ledger_entries").schema
                          ).write.parquet(f"{base}/ledger_entries.parquet")
    spark.createDataFrame([("Ann",), ("cash-desk",), ("Cash-Desk",), ("BOB",)], "account string").write.parquet(f"{base}/account_master.parquet")
    spark.createDataFrame([("Travel",)], "category string").write.parquet(f"{base}/category_master.parquet")
    rows = {r.entry_id: r for r in upkeep.run_name_repair(spark, base, str(tmp_path / "out")).collect()}
    assert [rows[i].account for i in range(10)] == ["Ann", "Ann", "Ann", "cash-desk", "CASH-DESK", "Cash-Desk", "BOB", "BOB", None, "Unknown"]
    assert all(r.category == "Travel" and r.repaired for r in rows.values())
    again = upkeep.run_name_repair(spark, str(tmp_path / "out" / "book"), str(tmp_path / "again")).collect()
    assert not any(r.repaired for r in again) and {r.entry_id: r.account for r in again} == {i: r.account for i, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_uploads_have_the_same_rows(spark, data_root, folder):
    base = data_folder(data_root, folder)
    batches, times = defaultdict(Counter), {}
    for r in set(spark.read.schema(IMPORT_ROWS).parquet(f"{base}/import_rows.parquet").collect()):
        batches[r.batch_id][tuple(r[c] for c in UPLOAD_TEXTS)] += 1
        times[r.batch_id] = min(r.uploaded_at, times.get(r.batch_id, r.uploaded_at))
    first, want = {}, set()
    for batch in sorted(batches, key=lambda b: (times[b], b)):
        content = frozenset(batches[batch].items())
        if content in first:
            want.add((batch, first[content], sum(batches[batch].values())))
        first.setdefault(content, batch)
    assert {tuple(r) for r in upkeep.repeated_uploads(spark, base).collect()} == want


def test_a_copied_upload_is_found_whatever_its_row_order(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "a", 2, None, "x", "", "c", "d", "1", at), (2, 1, "a", 3, "", "x", "", "c", "d", "1", at),
            (3, 2, "b", 2, "", "x", "", "c", "d", "1", at), (4, 2, "b", 3, None, "x", "", "c", "d", "1", at),
            (5, 3, "c", 2, "", "x", "", "c", "d", "1", at), (6, 3, "c", 3, "", "x", "", "c", "d", "1", at)]
    from pettyledger.operators.upkeep import repeated_uploads
    assert [tuple(r) for r in repeated_uploads(spark.createDataFrame(rows + rows[2:3], IMPORT_ROWS)).collect()] == [(2, 1, 2)]
