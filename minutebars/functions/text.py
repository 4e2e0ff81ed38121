"""Text cleaning and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written plainly: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# A whole number: optional sign and digits.
WHOLE_TEXT = r"^[+-]?\d+\z"
# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs, other white space and case are kept, so ``'XEF\\t'`` stays distinct.
    """
    return F.btrim(_col(c), F.lit(" "))


def strip_white_space(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), OUTER_WHITE_SPACE, "")


def fold_name(c: Column | str) -> Column:
    """Outer white space removed, then lower-cased by Unicode rules."""
    return F.lower(strip_white_space(c))


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def is_whole_text(c: Column | str) -> Column:
    """A whole number that also fits a 64-bit integer."""
    col = _col(c)
    return col.rlike(WHOLE_TEXT) & col.try_cast("bigint").isNotNull()


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal text to double; null when missing, empty or not a decimal."""
    col = _col(c)
    return F.when(is_decimal_text(col), col.try_cast("double"))


def parse_whole_text(c: Column | str) -> Column:
    """Whole-number text to bigint; null otherwise (``'1.5'`` gives null)."""
    col = _col(c)
    return F.when(col.rlike(WHOLE_TEXT), col.try_cast("bigint"))
