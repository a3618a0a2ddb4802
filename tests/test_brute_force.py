"""Queries without a SQL statement, checked against plain sequential Python versions."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pettyledger.operators import invoices as inv
from pettyledger.operators import reconcile as rec
from pettyledger.plans import edits as ED
from pettyledger.plans.ledger import ledger
from pettyledger.sources.tables import read_table
from tests.conftest import data_folder

FIELDS = ["entry_date", "account", "received", "category", "description", "spent"]


def replay_in_python(ledger_rows, sessions, edit_rows):
    """Apply sessions one at a time, in (opened_at, session_id) order, row by row."""
    book = {r["entry_id"]: {f: r[f] for f in FIELDS} for r in ledger_rows}
    added = []
    by_session = {}
    for e in edit_rows:
        by_session.setdefault(e["session_id"], []).append(e)
    for s in sorted(sessions, key=lambda s: (s["opened_at"], s["session_id"])):
        rows = by_session.get(s["session_id"], [])
        carried = {e["entry_id"] for e in rows if e["entry_id"] is not None}
        for vid in set(v for v in s["view_ids"] if v is not None):
            if vid not in carried:
                book.pop(vid, None)
        opened = s["opened_at"].astimezone(dt.timezone.utc).date()
        for e in rows:
            v = {"entry_date": e["entry_date"] or opened, "account": e["account"],
                 "received": e["received"] if e["received"] is not None else Decimal("0.00"),
                 "category": e["category"], "description": e["description"] or "",
                 "spent": e["spent"] if e["spent"] is not None else Decimal("0.00")}
            if e["entry_id"] is not None and e["entry_id"] in book:
                book[e["entry_id"]] = v
            elif v["account"] is not None and v["category"] is not None:
                added.append(v)
    return book, added


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_replay_matches_sequential_replay(spark, data_root, folder):
    base = data_folder(data_root, folder)
    ledger_rows = [r.asDict() for r in ledger(spark, base).collect()]
    sessions = [r.asDict() for r in read_table(spark, base, "edit_sessions").collect()]
    edit_rows = [r.asDict() for r in read_table(spark, base, "edit_rows").collect()]
    expected_kept, expected_added = replay_in_python(ledger_rows, sessions, edit_rows)
    out = [r.asDict() for r in ED.replay_edit_sessions(spark, base).collect()]
    stored_ids = {r["entry_id"] for r in ledger_rows}
    kept = {r["entry_id"]: {f: r[f] for f in FIELDS} for r in out if r["entry_id"] in stored_ids}
    added = [{f: r[f] for f in FIELDS} for r in out if r["entry_id"] not in stored_ids]
    assert kept == expected_kept
    def key(v):
        return tuple(str(v[f]) for f in FIELDS)
    assert Counter(map(key, added)) == Counter(map(key, expected_added))
    assert len({r["entry_id"] for r in out}) == len(out)


T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

line = st.tuples(st.sampled_from(["INV-1", "inv-1 ", "INV-2", "\tINV-3", "", None]),
                 st.sampled_from(["27AAAA", "27aaaa", "29BBBB", None]),
                 st.sampled_from(["2026-04-03", "03/04/2026", "04-04-2026", "pending", None]),
                 st.sampled_from(["100", "100.50", "101.004", "0", "-", None, "1,000.00"]))


def _py_reconcile(books, portal):
    def norm(x):
        if x is None:
            return None
        x = x.strip().upper()
        return x or None

    def date(x):
        if x is None:
            return None
        x = x.strip()
        for fmt in ("%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y"):
            try:
                return dt.datetime.strptime(x, fmt).strftime("%d-%m-%Y")
            except ValueError:
                pass
        return x

    def amount(x):
        try:
            return Decimal(x.strip()) if x is not None and x.strip().lstrip("-").replace(".", "", 1).isdigit() else Decimal(0)
        except Exception:
            return Decimal(0)

    def consolidate(lines):
        groups = {}
        for ordv, (i, g, d, a) in sorted(lines.items()):
            key = (norm(i), norm(g))
            grp = groups.setdefault(key, {"date": date(d), "igst": Decimal(0)})
            grp["igst"] += amount(a)
        return groups
    b, p = consolidate(books), consolidate(portal)
    out = Counter()
    for k, v in b.items():
        if None not in k and k in p:
            diff = (v["igst"] - p[k]["igst"]).quantize(Decimal("0.01"), rounding="ROUND_HALF_EVEN")
            out[(k, "matched" if abs(diff) <= 1 and v["date"] == p[k]["date"] else "mismatched")] += 1
        else:
            out[(k, "missing_in_portal")] += 1
    for k in p:
        if None in k or k not in b:
            out[(k, "missing_in_books")] += 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 50), line, max_size=8), st.dictionaries(st.integers(1, 50), line, max_size=8))
def test_reconciliation_matches_brute_force(spark, books, portal):
    from tests.test_reconcile_golden import books_df, portal_df
    b = books_df(spark, [(o, i, g, d, a, "0", "0", None) for o, (i, g, d, a) in books.items()])
    p = portal_df(spark, [(o, i, g, d, a, "0", "0") for o, (i, g, d, a) in portal.items()])
    out = rec.reconcile(inv.consolidated_books(b), inv.consolidated_portal(p)).collect()
    got = Counter(((r.invoice_key, r.gstin_key), r.status) for r in out)
    assert got == _py_reconcile(books, portal)
