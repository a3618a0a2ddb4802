"""Date parsing with an explicit list of formats, and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pettyledger.functions.text import clean_text

# Accepted date layouts, tried in this order; the first that gives a valid calendar date wins.
# Each is (shape of the whole text, Spark pattern).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
]

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _try_parse(text: Column, pattern: str) -> Column:
    if "HH" in pattern:
        return F.to_date(F.call_function("try_to_timestamp", text, F.lit(pattern)))
    return F.call_function("try_to_date", text, F.lit(pattern))


def parse_date_text(c: Column | str, trimmed: bool = False) -> Column:
    """Read trimmed text as a date in one of ``DATE_LAYOUTS``; null when none fits.

    Pass ``trimmed=True`` when the input is already trimmed, to skip the trimming expression.
    """
    text = (F.col(c) if isinstance(c, str) else c) if trimmed else clean_text(c)
    return F.coalesce(*[F.when(text.rlike(shape), _try_parse(text, pattern))
                        for shape, pattern in DATE_LAYOUTS])


def canonical_date_text(c: Column | str) -> Column:
    """``dd-MM-yyyy`` for a readable date, else the trimmed text; null stays null."""
    return F.coalesce(F.date_format(parse_date_text(c), "dd-MM-yyyy"), clean_text(c))


def month_name(c: Column | str) -> Column:
    """Full English month name of a date, such as ``July``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
