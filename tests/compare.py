"""Helpers that compare a Spark result with rows from an independent SQL engine."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Multiset equality of Spark rows and DuckDB rows (decimals compare by value)."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    want = rows_of(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nunexpected e.g. {list(extra)[:3]}")
