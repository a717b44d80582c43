"""Parsing and cleaning of feed text as built-in Column expressions.

Feeds arrive as text.  Every parser here returns NULL for text it cannot read
and has a matching ``*_ok`` test, so a conform step can tell "null in the
file" from "unreadable" and quarantine the latter.  Nothing here infers types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", compared after trimming and lower-casing.
NULL_TOKENS = ("", "na", "n/a", "null", "nan", "none")

# Shape of a plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Date layouts of the feeds: the regular shape each must have, and the Spark
# pattern that then reads it.  One or two digits for day and month.
DATE_LAYOUTS = {
    "ymd": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    "dmy": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    "dmy_dot": (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, data_type: str) -> Column:
    """Cast that yields NULL instead of failing on unreadable values."""
    return _col(c).try_cast(data_type)


# White-space characters stripped from both ends of a cell.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind (not only blanks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_null_token(c) -> Column:
    """True when non-null text reads as "no value" (empty, NA, NULL, nan ...)."""
    return F.lower(trim_ws(c)).isin(*NULL_TOKENS)


def parse_decimal(c, precision: int, scale: int) -> tuple[Column, Column]:
    """Exact decimal from text, rounded half away from zero to ``scale``.

    Returns ``(value, ok)``: ``value`` is NULL for null cells and null tokens;
    ``ok`` is false only for text that is neither a null token nor a plain
    number that fits the type.
    """
    text = trim_ws(c)
    # No null token has the shape of a number.
    value = try_cast(F.when(text.rlike(NUMBER_PATTERN), text), f"decimal({precision},{scale})")
    return value, decimal_ok(c, value)


def decimal_ok(c, value: Column) -> Column:
    """Whether :func:`parse_decimal` could read the text ``c``, from which it made ``value``."""
    return _col(c).isNull() | value.isNotNull() | is_null_token(c)


def parse_date(c, layout: str) -> Column:
    """Date from text in one of the feed layouts; NULL for other shapes or impossible days."""
    pattern, fmt = DATE_LAYOUTS[layout]
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def is_unpadded_date(c, layout: str) -> Column:
    """True for a readable date written with a one-digit day or month."""
    c = _col(c)
    parts = F.split(c, r"[-.]")
    if layout == "ymd":
        short = (F.length(parts.getItem(1)) < 2) | (F.length(parts.getItem(2)) < 2)
    else:
        short = (F.length(parts.getItem(0)) < 2) | (F.length(parts.getItem(1)) < 2)
    return parse_date(c, layout).isNotNull() & short


def _clean_code(c, remove: str) -> Column:
    cleaned = F.substring(F.replace(_col(c), F.lit(remove), F.lit("")), 1, 3)
    return F.when(~cleaned.isin("nan", ""), cleaned)


def clean_currency_code(c) -> Column:
    """Numeric currency code as the loader cleans it: drop every ".0", keep three characters."""
    return _clean_code(c, ".0")


def clean_iso_code(c) -> Column:
    """Letter currency code: drop every U+0098 control character, keep three characters."""
    return _clean_code(c, "\u0098")
