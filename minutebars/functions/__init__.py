"""Column expressions shared by the operators (all JVM-side Spark SQL)."""

from minutebars.functions.text import (
    fold_name,
    is_decimal_text,
    is_whole_text,
    parse_decimal_text,
    parse_whole_text,
    strip_spaces,
    strip_white_space,
)
from minutebars.functions.timetext import VALID_TIME_TEXT, parse_minute

__all__ = [
    "VALID_TIME_TEXT",
    "fold_name",
    "is_decimal_text",
    "is_whole_text",
    "parse_decimal_text",
    "parse_minute",
    "parse_whole_text",
    "strip_spaces",
    "strip_white_space",
]
