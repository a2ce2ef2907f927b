"""Strict value rules shared by every extraction path.

One rule holds at every level of a record: a malformed or non-integral value
becomes NULL, never an exception and never a silently truncated number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space characters, as Python's ``str.strip`` defines them.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

#: Text accepted as an integer: optional minus sign, then ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
#: Text accepted as a plain decimal number (no exponent, no separators).
DECIMAL_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strict_int(text: Column) -> Column:
    """INT from text of optional '-' and digits; anything else (or overflow) is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def plain_decimal(text: Column) -> Column:
    """DOUBLE from text holding a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def layout_amount(text: Column) -> Column:
    """DOUBLE from a printed amount: thousands separators removed, then a plain decimal."""
    return plain_decimal(F.regexp_replace(text, ",", ""))


def round_money(value: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(value, places)


def is_blank(text: Column) -> Column:
    """Non-null text that is empty after trimming white space."""
    return text.isNotNull() & (F.btrim(text, F.lit(WHITESPACE)) == "")
