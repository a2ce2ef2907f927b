"""Column expressions over labelled text layouts.

A chunk is split into lines at ``\\n``; a line into cells at `` | ``; a cell
``Label: value`` has the label before its first ``": "`` and the value after
it, trimmed of white space.

:func:`with_layout` splits each chunk once into flat per-cell arrays of
labels and values plus the index of each line's first cell.  A field is then
found with ``array_position`` (native code, no lambda per cell), and a block
of lines or a single line is a ``slice`` of those arrays.  All of it runs in
the JVM, inside the chunk's row: no shuffle and no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.functions.values import WHITESPACE, layout_amount, strict_int

CELL_SEP = " | "
CELL_SEP_PATTERN = r" \| "
LINE_SEP = "\n"

#: Columns added by :func:`with_layout`.
LAYOUT_COLUMNS = ("_first", "_labels", "_values", "_cell_lines", "_starts", "_nlines",
                  "_ncells")


@dataclass(frozen=True)
class Field:
    """One extracted field: output column, printed label and value kind
    (``text``, ``int`` or ``amount``)."""

    name: str
    label: str
    kind: str = "text"


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.btrim(text, F.lit(WHITESPACE))


def with_layout(df: DataFrame, text_column: str) -> DataFrame:
    """Add the per-chunk layout arrays (see module docstring), each computed once."""
    def cell(c: Column, i: Column) -> Column:
        at = F.instr(c, ": ")
        return F.struct(i.alias("line"),
                        F.when(at > 0, F.substring(c, F.lit(1), at - 1)).alias("label"),
                        F.when(at > 0, trim_ws(F.substring(c, at + 2, F.length(c))))
                        .alias("value"))

    staged = evaluate_once(df, _lines=F.split(F.col(text_column), LINE_SEP))
    lines = F.col("_lines")
    staged = evaluate_once(
        staged,
        _cells=F.flatten(F.transform(lines, lambda ln, i: F.transform(
            F.split(ln, CELL_SEP_PATTERN), lambda c: cell(c, i)))),
        _first=F.transform(lines, lambda ln: F.substring_index(ln, CELL_SEP, 1)),
        _nlines=F.size(lines))
    cells = F.col("_cells")
    starts = F.filter(F.transform(cells, lambda c, k: F.when(
        (k == 0) | (c.getField("line") != F.get(cells, k - 1).getField("line")), k)
        .otherwise(-1)), lambda k: k >= 0)
    return evaluate_once(
        staged,
        _labels=F.transform(cells, lambda c: c.getField("label")),
        _values=F.transform(cells, lambda c: c.getField("value")),
        _cell_lines=F.transform(cells, lambda c: c.getField("line")),
        _starts=starts,
        _ncells=F.size(cells)).drop("_lines", "_cells")


def value_in(labels: Column, values: Column, label: str) -> Column:
    """Value of the first cell with exactly ``label``; NULL when there is none."""
    return F.get(values, F.array_position(labels, label) - 1)


def has_label(labels: Column, label: str) -> Column:
    return F.coalesce(F.array_contains(labels, label), F.lit(False))


def typed(value: Column, kind: str) -> Column:
    if kind == "int":
        return strict_int(value)
    if kind == "amount":
        return layout_amount(value)
    return value


def field_values(labels: Column, values: Column, fields) -> list[Column]:
    """One typed column per field, each from the first cell with its label."""
    return [typed(value_in(labels, values, f.label), f.kind).alias(f.name) for f in fields]


def _cell_range(first_line: Column, stop_line: Column) -> tuple[Column, Column]:
    start = F.get(F.col("_starts"), first_line)
    stop = F.coalesce(F.get(F.col("_starts"), stop_line), F.col("_ncells"))
    return start, stop


def span(first_line: Column, stop_line: Column) -> Column:
    """STRUCT<labels, values> of the cells of lines ``[first_line, stop_line)``."""
    start, stop = _cell_range(first_line, stop_line)
    return F.struct(F.slice(F.col("_labels"), start + 1, stop - start).alias("labels"),
                    F.slice(F.col("_values"), start + 1, stop - start).alias("values"))


def lines_starting(first_cell: str, first_line: Column | None = None,
                   stop_line: Column | None = None) -> Column:
    """Spans of the lines in ``[first_line, stop_line)`` whose first cell is exactly
    ``first_cell`` (the whole chunk by default)."""
    lo = first_line if first_line is not None else F.lit(0)
    hi = stop_line if stop_line is not None else F.col("_nlines")
    picked = F.filter(F.sequence(lo, hi - 1),
                      lambda li: F.coalesce(F.get(F.col("_first"), li) == first_cell,
                                            F.lit(False)))
    return F.transform(picked, lambda li: span(li, li + 1))


def with_blocks(df: DataFrame, opener_pattern: str, end_label: str | None,
                item_first_cell: str | None) -> DataFrame:
    """Add ``_blocks``: ARRAY<STRUCT<key, labels, values, items>> of a laid-out chunk.

    A block opens at a line whose first cell matches ``opener_pattern`` (its
    first group is the key) and runs up to the next opener or the first later
    line holding an ``end_label`` cell.  ``items`` are the spans of the block's
    lines starting with ``item_first_cell``.
    """
    opens = F.filter(F.transform("_first", lambda f, i: F.when(
        F.coalesce(f.rlike(opener_pattern), F.lit(False)), i).otherwise(-1)),
        lambda i: i >= 0)
    if end_label:
        ends = F.filter(F.transform("_labels", lambda lab, k: F.when(
            lab == end_label, F.get(F.col("_cell_lines"), k)).otherwise(-1)),
            lambda li: li >= 0)
    else:
        ends = F.array().cast("array<int>")
    staged = evaluate_once(df, _opens=opens, _ends=ends)

    def block(o: Column, k: Column) -> Column:
        next_open = F.coalesce(F.get(F.col("_opens"), k + 1), F.col("_nlines"))
        next_end = F.coalesce(F.get(F.filter("_ends", lambda e: e > o), 0), F.col("_nlines"))
        stop = F.least(next_open, next_end)
        whole = span(o, stop)
        items = (lines_starting(item_first_cell, o, stop) if item_first_cell
                 else F.array().cast("array<struct<labels:array<string>,values:array<string>>>"))
        return F.struct(
            F.regexp_extract(F.get(F.col("_first"), o), opener_pattern, 1).alias("key"),
            whole.getField("labels").alias("labels"),
            whole.getField("values").alias("values"),
            items.alias("items"))

    return evaluate_once(staged, _blocks=F.transform("_opens", block)).drop("_opens", "_ends")
