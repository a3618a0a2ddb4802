"""Statement scope: selected years, month names and accounts.

A row is in scope when its date's year is selected (if any year is) and its month is selected
(if any month is), and its account is selected (if any account is). An empty list does not
filter; a selected month matches in every selected year. When years are selected the period
test is emitted as date ranges, which Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pettyledger.functions.dates import MONTH_NAMES


@dataclass(frozen=True)
class Scope:
    years: tuple[int, ...] = ()
    months: tuple[str, ...] = ()
    accounts: tuple[str, ...] = ()

    @property
    def has_period(self) -> bool:
        return bool(self.years or self.months)

    def month_numbers(self) -> list[int]:
        return sorted({MONTH_NAMES.index(m) + 1 for m in self.months})


def _range(date: Column, start: dt.date, end: dt.date) -> Column:
    return (date >= F.lit(start)) & (date < F.lit(end))


def period_test(scope: Scope, date: Column | str = "entry_date") -> Column:
    """The year-and-month part of the scope; a null date is never inside a selected period."""
    date = F.col(date) if isinstance(date, str) else date
    if not scope.has_period:
        return F.lit(True)
    if scope.years:
        months = scope.month_numbers() or list(range(1, 13))
        spans = []
        for y in sorted(set(scope.years)):
            if not scope.months:
                spans.append((dt.date(y, 1, 1), dt.date(y + 1, 1, 1)))
                continue
            for m in months:
                end = dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)
                spans.append((dt.date(y, m, 1), end))
        test = F.lit(False)
        for start, end in spans:
            test = test | _range(date, start, end)
        return date.isNotNull() & test
    return date.isNotNull() & F.month(date).isin(scope.month_numbers())


def account_test(scope: Scope, account: Column | str = "account") -> Column:
    account = F.col(account) if isinstance(account, str) else account
    return account.isin(list(scope.accounts)) if scope.accounts else F.lit(True)


def scope_test(scope: Scope, date: Column | str = "entry_date",
               account: Column | str = "account") -> Column:
    return period_test(scope, date) & account_test(scope, account)


def scope_entries(ledger: DataFrame, scope: Scope) -> DataFrame:
    """The ledger rows inside the scope, unchanged."""
    return ledger.where(scope_test(scope))
