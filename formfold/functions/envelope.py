"""Access to extraction envelopes.

An envelope is JSON ``{"error_message": ..., "response": {...}}`` whose
scalars are wrapped as ``{"value": x}``.  Spark's JSON readers rewrite numbers
(``12.50`` becomes ``12.5``), so bare numbers are first turned into marked
strings.  Leaves are then read as text, exactly as they were written, and typed
by the strict value rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from formfold.functions.values import plain_decimal, strict_int

#: Only standard JSON is parseable.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: First character of a string that stands for a bare number.  Strings that hold this character
#: themselves hold it twice while numbers are marked.
_MARK = "\u0001"
#: What stands before the next bare number: whole strings, and anything that starts no number.
_BEFORE = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
#: A JSON number in value position.
_NUMBER = (r"(?<![\w.+-])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
           r"(?=\s*(?:[,\]}]|\z))")


def json_text(df: DataFrame, column: str = "extracted") -> Column:
    """The envelope column as JSON text, whether it is stored as text, VARIANT or a struct."""
    text = F.col(column)
    return text if isinstance(df.schema[column].dataType, StringType) else F.to_json(text)


def with_marked_numbers(text: Column) -> Column:
    """JSON text in which each bare number is a string that starts with the mark.

    One pass goes from number to number and over the strings between them.  It ends early only
    in a text that is not JSON, which then fails to parse.
    """
    doubled = F.when(F.contains(text, F.lit(r"\u0001")), F.regexp_replace(
        text, r"(?<!\\)((?:\\\\)*+)\\u0001", r"$1\\u0001\\u0001")).otherwise(text)
    return F.regexp_replace(doubled, f"{_BEFORE}({_NUMBER})", r'$1"\\u0001$2"')


def read_json(marked: Column, kind: DataType | str) -> Column:
    """Read JSON text into ``kind``; parts of another shape become NULL."""
    return F.from_json(marked, kind, STRICT_JSON)


def with_end(text: Column) -> Column:
    """The items of an array that holds ``text`` and an end mark; see :func:`is_json`."""
    return read_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>")


def is_json(items: Column) -> Column:
    """Whether the text that :func:`with_end` read is one JSON value and nothing else.

    Spark's readers stop after the first value.  As the first of two items of an array, a value
    with anything behind it breaks the array or changes its size.
    """
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == "end"), F.lit(False))


def text_leaf(raw: Column) -> Column:
    """A string as is; other non-null values as their JSON text, numbers as written."""
    plain = F.regexp_replace(raw, f"{_MARK}({_MARK}?)", "$1")
    plain = F.regexp_replace(plain, r'"\\u0001(?!\\u0001)([^"]*)"', "$1")
    plain = F.replace(plain, F.lit(r"\u0001\u0001"), F.lit(r"\u0001"))
    marked = F.contains(raw, F.lit(_MARK)) | F.contains(raw, F.lit(r"\u0001"))
    return F.when(marked, plain).otherwise(raw)  # most texts hold no mark


def int_leaf(raw: Column) -> Column:
    """A JSON integer, or a string of optional '-' and digits; else NULL."""
    return strict_int(text_leaf(raw))


def number_leaf(raw: Column) -> Column:
    """A JSON number, or a string holding a plain decimal number; else NULL."""
    return F.when(raw.rlike(f"^{_MARK}[^{_MARK}]"), text_leaf(raw).try_cast("double")) \
        .otherwise(plain_decimal(raw))


def leaf(raw: Column, kind: str) -> Column:
    """The typed value of a leaf that was read as text."""
    return {"int": int_leaf, "amount": number_leaf, "text": text_leaf}[kind](raw)
