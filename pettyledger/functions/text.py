"""Text cleaning: outer white space, match keys and keyword tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: ASCII controls \t \n \v \f \r and
# \x1c-\x1f, the space, NEL, no-break space and the Unicode space separators, line and
# paragraph separators. Spark's one-argument trim() removes only the ASCII space, so keys
# padded with a tab or a no-break space would otherwise fail to match.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regular-expression class, for SQL engines without a character-set trim.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing white space (tabs and Unicode spaces too); null stays null.

    ``trim(BOTH chars FROM text)`` removes any of the listed characters from both ends without
    running a regular expression.
    """
    return F.trim(_col(c).cast("string"), F.lit(WHITESPACE_CHARS))


def null_if_blank(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def match_key(c: Column | str) -> Column:
    """Matching form of an invoice number or GSTIN: trimmed, upper-cased, empty as null.

    Inner spaces and punctuation are kept, so only case and padding are forgiven.
    """
    return null_if_blank(F.upper(clean_text(c)))


def or_blank(c: Column | str) -> Column:
    """Null text as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """Case-insensitive literal substring test against any of ``words``."""
    upper = F.upper(_col(c))
    test = F.lit(False)
    for word in words:
        test = test | upper.contains(F.lit(word.upper()))
    return F.coalesce(test, F.lit(False))
