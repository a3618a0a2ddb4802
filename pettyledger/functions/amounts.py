"""Amounts: strict numerals, lenient tax text, null defaults and rupee formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pettyledger.functions.text import clean_text

# A plain decimal numeral: optional minus, digits, optional point and digits.
NUMERAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: Column | str, trimmed: bool) -> Column:
    return _col(c) if trimmed else clean_text(c)


def is_numeral(c: Column | str, trimmed: bool = False) -> Column:
    """True when the trimmed text is a plain decimal numeral (null for null input)."""
    return _text(c, trimmed).rlike(NUMERAL)


def parse_amount(c: Column | str, dtype: T.DecimalType = T.DecimalType(20, 6),
                 trimmed: bool = False) -> Column:
    """Lenient tax reading: the numeral's value, else 0 (null, blank, '-', '1,234.50').

    A numeral too large for the type stops the job with an error that shows it.
    """
    text = _text(c, trimmed)
    too_large = F.raise_error(F.concat(F.lit("tax amount out of range: "), text)).cast(dtype)
    return F.when(text.rlike(NUMERAL), F.coalesce(text.try_cast(dtype), too_large)).otherwise(F.lit(0).cast(dtype))


def round_half_even(c: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding); Spark's round() rounds half up."""
    return F.bround(c, scale)


def parse_money(c: Column | str, dtype: T.DecimalType = T.DecimalType(18, 2),
                trimmed: bool = False) -> Column:
    """Strict ledger reading: the numeral rounded half-even to the type's scale, blank as 0.

    Text that is not a numeral, or one too large for the type, gives null here; batch validation
    rejects such rows first.
    """
    text = _text(c, trimmed)
    # a fraction's digits beyond the first one rounded off only tell whether there is more
    more = rf"(\.[0-9]{{{dtype.scale + 1}}})[0-9]*[1-9][0-9]*$"
    cut = F.when(F.length(text) > 12, F.regexp_replace(text, more, "$11")).otherwise(text)
    exact = cut.try_cast(T.DecimalType(38, 10))
    value = F.when(text.rlike(NUMERAL), F.bround(exact, dtype.scale).try_cast(dtype))
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(0).cast(dtype)).otherwise(value)


def or_zero(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Null amounts as 0, keeping the column's type when given."""
    c = _col(c)
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    return F.coalesce(c, zero)


def format_money(c: Column | str) -> Column:
    """Rupee text: '₹', a minus sign for negatives, grouped digits and two decimals."""
    c = _col(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("₹"), sign, F.format_number(F.abs(c), 2))
