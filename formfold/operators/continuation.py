"""Numbered blocks that a page break cut in two, put back together.

Where a record runs over several pages, the next page's header lines stand in the middle of a
block, often inside a text that wraps over lines.  Each block is read as one sequence of lines
from which the headers are taken out; a labelled text then runs up to the next label.
Everything happens inside the chunk's row, so no line crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.functions.layout import CELL_SEP, LINE_SEP, trim_ws
from formfold.functions.values import strict_int
from formfold.presets import REPAIR_ORDERS, LayoutPreset

#: A page's first line, and how the record's own marker line ends on later pages.
PAGE_HEADER, CONTINUED = "Service Department - Copy", "(continued)"
#: Texts that may wrap over lines, and the label that ends the last of them.
WRAPPED, AFTER = {"complaint": "Complaint: ", "cause": "Cause: ", "correction": "Correction: "}, "Hours: "


def _places(items: Column, wanted) -> Column:
    """Positions, from 0, of the items for which ``wanted`` holds."""
    return F.filter(F.transform(items, lambda x, i: F.when(wanted(x), i).otherwise(-1)), lambda i: i >= 0)


def merge_continued_blocks(chunks: DataFrame, preset: LayoutPreset = REPAIR_ORDERS) -> DataFrame:
    """``path, <number>, <block key>, page_breaks`` and the wrapped texts of every block that
    goes on after a page header.

    ``page_breaks`` counts the breaks inside the block.  A text is NULL without its label and
    empty if nothing stands behind it; its lines are joined by single spaces.
    """
    number = preset.number_column
    end = f"{preset.block_end_label}: "
    marker = F.concat(F.lit("RO "), F.col(number), F.lit(" "))

    def is_header(line: Column) -> Column:
        return (line == PAGE_HEADER) | (F.startswith(line, F.col("_marker")) & F.endswith(line, F.lit(CONTINUED)))

    lines = F.filter(F.split(preset.content_column, LINE_SEP), lambda x: trim_ws(x) != "")
    rows = evaluate_once(chunks.select("path", number, preset.content_column), _lines=lines, _marker=marker)
    rows = evaluate_once(
        rows, _opens=_places(F.col("_lines"), lambda x: F.substring_index(x, CELL_SEP, 1).rlike(preset.block_opener)),
        _ends=_places(F.col("_lines"), lambda x: F.startswith(x, F.lit(end))))

    def block(start: Column, k: Column) -> Column:
        stop = F.least(F.coalesce(F.get("_opens", k + 1), F.size("_lines")),
                       F.coalesce(F.get(F.filter("_ends", lambda e: e > start), 0), F.size("_lines")))
        return F.struct(F.slice("_lines", start + 1, stop - start).alias("_block"))

    blocks = rows.select("path", number, "_marker", F.inline(F.transform("_opens", block)))
    blocks = evaluate_once(blocks, _headers=F.transform("_block", is_header))
    breaks = F.size(F.filter(F.transform(
        "_headers", lambda h, i: ~h & (i > 0) & F.get("_headers", i - 1)), lambda follows: follows))
    blocks = blocks.withColumn("page_breaks", breaks).where(F.col("page_breaks") > 0)
    blocks = evaluate_once(blocks, _text=F.filter("_block", lambda x, i: ~F.get("_headers", i)))
    labels = [*WRAPPED.values(), AFTER]
    blocks = evaluate_once(blocks, _cuts=_places(F.col("_text"), lambda x: F.greatest(
        *[F.startswith(x, F.lit(label)) for label in labels])))

    def text(label: str) -> Column:
        first = F.get(_places(F.col("_text"), lambda x: F.startswith(x, F.lit(label))), 0)
        stop = F.coalesce(F.get(F.filter("_cuts", lambda c: c > first), 0), F.size("_text"))
        rest = F.transform(F.slice("_text", first + 2, stop - first - 1), trim_ws)
        opening = trim_ws(F.substr(F.get("_text", first), F.lit(len(label) + 1)))
        return F.when(first.isNotNull(), trim_ws(F.array_join(F.concat(F.array(opening), rest), " ")))

    key = F.regexp_extract(F.substring_index(F.get("_block", 0), CELL_SEP, 1), preset.block_opener, 1)
    return blocks.select("path", number, strict_int(key).alias(preset.block_key), "page_breaks",
                         *[text(label).alias(name) for name, label in WRAPPED.items()])
