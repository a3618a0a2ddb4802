"""Small table builders for the golden-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pettyledger.schemas import ACCOUNT_MASTER, CATEGORY_MASTER, LEDGER_ENTRIES

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ledger_df(spark, rows):
    """rows: (entry_id, date, account, received, category, description, spent)."""
    data = [(i, d(dt_), a, money(r), c, desc, money(s), EPOCH) for i, dt_, a, r, c, desc, s in rows]
    return spark.createDataFrame(data, LEDGER_ENTRIES)


def accounts_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], ACCOUNT_MASTER)


def categories_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], CATEGORY_MASTER)


# The edge ledger: four accounts, one idle; vouchers across two years.
EDGE_ROWS = [
    (1, "2025-12-20", "asha", 1000, "Travel", "float", 100),
    (2, "2026-01-05", "asha", 0, "Travel", "taxi", 200),
    (3, "2026-02-10", "asha", 500, "Repairs", "top-up", 50),
    (4, "2026-03-03", "asha", 0, "Travel", "taxi", 300),
    (5, "2026-02-15", "bela", 400, "Repairs", None, 0),
    (6, "2026-03-03", "bela", 0, "Repairs", "pump", 450),
    (7, "2026-03-03", "bela", 0, "Repairs", "pump", 150),
    (8, "2025-11-01", "chand", 700, "Travel", "float", 100),
]
EDGE_ACCOUNTS = ["asha", "bela", "chand", "dev"]
