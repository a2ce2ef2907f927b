"""Column expressions for words, lines and word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, so that punctuation does not matter."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def windows(count: Column, length: int) -> Column:
    """Start positions (from 0) of all windows of ``length`` among ``count`` items."""
    return F.when(count >= length, F.sequence(F.lit(0), count - length)) \
        .otherwise(F.array().cast("array<int>"))
