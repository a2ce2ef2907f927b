"""Record chunking: cut each file's element sequence into one text chunk per record.

A record starts at a marker element and takes every later element of the same
file up to the next marker; repeats of a number anywhere in the file (as on
continuation pages) merge into one chunk.  Footers, untyped elements and
elements without content are dropped; elements before the first marker belong
to no record.

Because a parsed file arrives as one row holding its whole element array, the
default strategy works inside that row with array functions: sort the
elements, find marker positions, slice the array between them and merge the
slices of equal numbers.  No element crosses a shuffle and chunks never cross
files by construction.  :func:`chunk_records_by_window` is the row-per-element
formulation (window forward fill plus aggregate) for element tables that are
already exploded; both give the same chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.functions.layout import LINE_SEP, with_layout
from formfold.operators.elements import (RecordMarker, drop_boilerplate, element_array,
                                         explode_elements, first_page, forward_fill,
                                         assemble_records, detect_markers)

DEFAULT_DROP_TYPES = ("page_footer",)


def _sorted_elements(elements: Column, located: bool) -> Column:
    """Non-null elements ordered by id, ties by content, as (id, content, type, page), and
    with (confidence, box) if ``located``."""
    def shape(e: Column) -> Column:
        place = [e.getField("confidence").alias("confidence"),
                 F.get(e.getField("bbox"), 0).getField("coord").alias("box")] if located else []
        return F.struct(e.getField("id").alias("id"), e.getField("content").alias("content"),
                        e.getField("type").alias("type"), first_page(e.getField("bbox")).alias("page"), *place)

    return F.array_sort(F.transform(F.filter(elements, lambda e: e.isNotNull()), shape))


def _kept(drop_types: tuple[str, ...]):
    def keep(e: Column) -> Column:
        return (e.getField("type").isNotNull() & ~e.getField("type").isin(*drop_types)
                & e.getField("content").isNotNull())
    return keep


def record_groups(parsed: DataFrame, marker: RecordMarker,
                  drop_types: tuple[str, ...] = DEFAULT_DROP_TYPES,
                  column: str = "parsed", located: bool = False) -> DataFrame:
    """One row per (path, number) with the record's kept elements in order.

    Output: ``path, number, elems ARRAY<STRUCT<id, content, type, page>>``; ``located`` adds
    each element's confidence and first box.
    """
    keep = _kept(drop_types)
    step1 = evaluate_once(parsed.select("path", element_array(parsed, column).alias("_e")),
                          s=_sorted_elements(F.col("_e"), located)).drop("_e")
    s = F.col("s")
    # Positions of marker elements, ascending.
    step2 = evaluate_once(step1, m=F.filter(F.transform(s, lambda e, i: F.when(
        marker.matches(e.getField("type"), e.getField("content")), i).otherwise(-1)),
        lambda i: i >= 0))
    m = F.col("m")
    # One segment per marker: the marker and the elements up to the next marker.
    segments = F.transform(m, lambda p, k: F.struct(
        marker.number(F.get(s, p).getField("type"), F.get(s, p).getField("content"))
        .alias("number"),
        k.alias("seg"),
        F.filter(F.slice(s, p + 1, F.coalesce(F.get(m, k + 1), F.size(s)) - p), keep)
        .alias("elems")))
    step3 = evaluate_once(step2, t=F.array_sort(segments)).select("path", "t")
    t = F.col("t")
    # Start positions of each run of equal numbers in the sorted segments.
    step4 = evaluate_once(step3, g=F.filter(F.transform(t, lambda x, i: F.when(
        (i == 0) | (x.getField("number") != F.get(t, i - 1).getField("number")), i)
        .otherwise(-1)), lambda i: i >= 0))
    g = F.col("g")
    groups = F.transform(g, lambda start, j: F.struct(
        F.get(t, start).getField("number").alias("number"),
        F.flatten(F.transform(
            F.slice(t, start + 1, F.coalesce(F.get(g, j + 1), F.size(t)) - start),
            lambda x: x.getField("elems"))).alias("elems")))
    return step4.select("path", F.inline(groups))


def chunk_records(parsed: DataFrame, marker: RecordMarker,
                  number_column: str = "ro_number", content_column: str = "ro_content",
                  drop_types: tuple[str, ...] = DEFAULT_DROP_TYPES, sep: str = "\n",
                  column: str = "parsed") -> DataFrame:
    """``path, <number>, <content>``: one newline-joined chunk per record per file."""
    groups = record_groups(parsed, marker, drop_types, column)
    return groups.select(
        "path", F.col("number").alias(number_column),
        F.array_join(F.transform("elems", lambda e: e.getField("content")), sep)
        .alias(content_column))


def trace_fields(parsed: DataFrame, marker: RecordMarker, fields, number_column: str = "ro_number",
                 drop_types: tuple[str, ...] = DEFAULT_DROP_TYPES) -> DataFrame:
    """Where each of a record's ``fields`` was read: the element with its page, box and confidence.

    One row per record and field whose label the record has, from its first cell with that
    label; ``value`` is the cell's text.  Runs inside each file's row.
    """
    text = F.array_join(F.transform("elems", lambda e: e.getField("content")), LINE_SEP)
    # The element that each line of the record's text comes from.
    owner = F.flatten(F.transform("elems", lambda e: F.array_repeat(
        F.struct(*[e.getField(c).alias(c) for c in ("id", "confidence", "page", "box")]),
        F.size(F.split(e.getField("content"), LINE_SEP)))))
    records = evaluate_once(record_groups(parsed, marker, drop_types, located=True), _text=text, _owner=owner)
    cells = with_layout(records.drop("elems"), "_text")

    def found(field) -> Column:
        at = F.array_position("_labels", field.label).cast("int") - 1
        source = F.get("_owner", F.get("_cell_lines", at))
        return F.when(at >= 0, F.struct(
            F.lit(field.name).alias("field"), F.get("_values", at).alias("value"), source["id"].alias("element_id"),
            source["confidence"].alias("confidence"), source["page"].alias("page_id"), source["box"].alias("box")))

    every = F.filter(F.array(*[found(f) for f in fields]), lambda x: x.isNotNull())
    return cells.select("path", F.col("number").alias(number_column), F.inline(every))


def record_page_spans(parsed: DataFrame, marker: RecordMarker,
                      number_column: str = "ro_number",
                      drop_types: tuple[str, ...] = DEFAULT_DROP_TYPES) -> DataFrame:
    """Per record in a file: element count and the pages it spans."""
    groups = record_groups(parsed, marker, drop_types)
    pages = F.filter(F.transform("elems", lambda e: e.getField("page")),
                     lambda p: p.isNotNull())
    return groups.select(
        "path", F.col("number").alias(number_column),
        F.size("elems").cast("bigint").alias("n_elements"),
        F.array_min(pages).alias("first_page"),
        F.array_max(pages).alias("last_page"),
        F.size(F.array_distinct(pages)).cast("bigint").alias("n_pages"))


def files_without_records(parsed: DataFrame, marker: RecordMarker,
                          column: str = "parsed") -> DataFrame:
    """Files that yield no chunk, with the first reason: unparsed, empty or no_marker."""
    elements = element_array(parsed, column)
    has_marker = F.exists(elements, lambda e: e.isNotNull() & marker.matches(
        e.getField("type"), e.getField("content")))
    reason = (F.when(elements.isNull(), F.lit("unparsed"))
              .when(F.size(elements) == 0, F.lit("empty"))
              .when(~has_marker, F.lit("no_marker")))
    return (parsed.select("path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def chunk_records_by_window(parsed: DataFrame, marker: RecordMarker,
                            number_column: str = "ro_number",
                            content_column: str = "ro_content",
                            drop_types: tuple[str, ...] = DEFAULT_DROP_TYPES,
                            sep: str = "\n") -> DataFrame:
    """The row-per-element formulation: explode, mark, forward-fill, drop, assemble.

    The window and the aggregate share one exchange on ``path``.
    """
    rows = detect_markers(explode_elements(parsed), marker, "_marker")
    order = ["element_id", "element_content", "element_type", "page_id"]
    filled = forward_fill(rows, "_marker", ["path"], order, number_column)
    kept = drop_boilerplate(filled, number_column, drop_types)
    return assemble_records(kept, ["path", number_column], order, sep=sep,
                            output=content_column)
