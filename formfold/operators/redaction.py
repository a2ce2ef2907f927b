"""Copies of documents for sharing, without the personal values printed in them.

A value found in one labelled cell is removed wherever it occurs, in any file.  The values grow
with the documents, so they are not sent to every task: each value is joined to the files that
hold its longest run of letters and digits, and only those files are searched for it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.layout import trim_ws
from formfold.operators.parsing import decoded_text, parse_outcome
from formfold.session import ship_package
from formfold.sources.files import is_hidden

#: Ends of cells: a page or line ends, or the next cell begins.
CELL_END = r"[\f\n]| \| "
RUN = re.compile("[0-9a-z]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, which keeps every character in its place."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def labelled_values(texts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``value``: the distinct non-empty values of all cells with one of ``labels``, in lower case."""
    cell = F.col("cell")
    of_label = [F.when(cell.startswith(f"{label}: "), F.substring(cell, len(label) + 3, 1 << 30))
                for label in labels]
    return texts.select(F.explode(F.split("text", CELL_END)).alias("cell")) \
        .select(ascii_lower(trim_ws(F.coalesce(*of_label))).alias("value")) \
        .where("value != ''").distinct()


def remove_values(text: str, values: Iterable[str]) -> tuple[str, int]:
    """``text`` without the characters of any occurrence, and how many of ``values`` occur.

    ``values`` are in lower case.  An occurrence has no ASCII letter or digit beside it.
    Occurrences may overlap: all are looked for in the text as given.
    """
    lowered = text.translate(_LOWER)
    by_run: dict[str, list[tuple[str, int]]] = {}
    found: list[tuple[int, int, str]] = []

    def test(value: str, start: int) -> None:
        stop = start + len(value)
        if start >= 0 and lowered.startswith(value, start) \
                and not RUN.match(lowered[max(start - 1, 0):start]) and not RUN.match(lowered[stop:stop + 1]):
            found.append((start, stop, value))

    for value in values:
        run = max(RUN.findall(value), key=len, default="")
        if run:
            by_run.setdefault(run, []).append((value, value.index(run)))
        else:
            at = lowered.find(value)
            while at >= 0:
                test(value, at)
                at = lowered.find(value, at + 1)
    for match in RUN.finditer(lowered):
        for value, offset in by_run.get(match.group(), ()):
            test(value, match.start() - offset)
    kept, end = [], 0
    for start, stop, _ in sorted(found):
        kept.append(text[end:start])
        end = max(end, stop)
    return "".join(kept) + text[end:], len({value for *_, value in found})


def redact_files(files: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``path, content, num_values``: every readable file without the values of ``labels``.

    Hidden and unreadable files are left out.  A file without such values comes back whole,
    apart from a leading byte-order mark; repeated rows are redacted alike.
    """
    ship_package(files.sparkSession)
    length = F.col("length") if "length" in files.columns else None
    texts = files.where(~F.coalesce(is_hidden(F.col("path")), F.lit(False))) \
        .where(parse_outcome(F.col("content"), length) == "parsed") \
        .select("path", decoded_text(F.col("content")).alias("text"))

    # A value without letters and digits is looked up by its first character.
    runs = F.regexp_extract_all("value", F.lit(f"({RUN.pattern})"))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("size"), r.alias("run"))))
    values = labelled_values(texts, labels).select(
        "value", F.xxhash64(F.coalesce(longest["run"], F.substring("value", 1, 1))).alias("key"))
    parts = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit("([0-9a-z]+|[^0-9a-z])"))
    keys = texts.select("path", F.explode(F.array_distinct(parts)).alias("part")) \
        .select("path", F.xxhash64("part").alias("key"))
    wanted = keys.join(values, "key").groupBy(F.col("path").alias("of_path")) \
        .agg(F.collect_set("value").alias("values"))

    # Whole files are large: Arrow would hand Python thousands of them at a time.
    @F.udf("content string, num_values long", useArrow=False)
    def redacted(text, values):
        return remove_values(text, [] if values is None else values)

    return texts.join(wanted, F.col("path").eqNullSafe(F.col("of_path")), "left") \
        .select("path", redacted("text", "values").alias("copy")).select("path", "copy.*")
