"""Layout elements of parsed files.

A parsed file is one row whose ``parsed`` payload holds
``document.elements: ARRAY<STRUCT<id, type, content, confidence, bbox>>``.
These operators read that payload (typed struct, VARIANT or JSON text), turn
it into rows when a row-per-element view is wanted, and find record markers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

#: Layout of a parser result: the element array plus an error slot.
ELEMENTS_DDL = ("ARRAY<STRUCT<id: BIGINT, type: STRING, content: STRING, confidence: DOUBLE, "
                "bbox: ARRAY<STRUCT<page_id: BIGINT, coord: ARRAY<BIGINT>>>>>")
PARSED_DDL = f"STRUCT<document: STRUCT<elements: {ELEMENTS_DDL}>, error_message: STRING>"


@dataclass(frozen=True)
class RecordMarker:
    """What opens a record: an element of one of ``types`` whose content matches
    ``pattern`` at its very start.  The pattern's first group is the record number."""

    pattern: str
    types: tuple[str, ...] = ("text",)

    def number(self, element_type: Column, content: Column) -> Column:
        """The record number of a marker element, else NULL."""
        hit = element_type.isin(*self.types) & content.rlike(self.pattern)
        return F.when(hit, F.regexp_extract(content, self.pattern, 1))

    def matches(self, element_type: Column, content: Column) -> Column:
        return F.coalesce(element_type.isin(*self.types) & content.rlike(self.pattern),
                          F.lit(False))


def parsed_payload(df: DataFrame, column: str = "parsed") -> Column:
    """The parser payload as a typed struct, whatever form it is stored in."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return F.from_json(F.col(column), PARSED_DDL)
    if isinstance(dtype, VariantType):
        return F.try_variant_get(F.col(column), "$", PARSED_DDL)
    return F.col(column)


def element_array(df: DataFrame, column: str = "parsed") -> Column:
    """``parsed.document.elements``; NULL when any level is NULL."""
    return parsed_payload(df, column).getField("document").getField("elements")


def first_page(bbox: Column) -> Column:
    """Page of an element's first box; NULL when the box list is NULL or empty."""
    return F.get(bbox, 0).getField("page_id")


def explode_elements(parsed: DataFrame, column: str = "parsed") -> DataFrame:
    """One row per element: ``path, element_id, element_type, element_content,
    page_id, confidence``.  NULL or empty arrays yield no rows; values are verbatim."""
    e = F.col("e")
    return (parsed.select("path", F.explode(element_array(parsed, column)).alias("e"))
            .select("path",
                    e.getField("id").alias("element_id"),
                    e.getField("type").alias("element_type"),
                    e.getField("content").alias("element_content"),
                    first_page(e.getField("bbox")).alias("page_id"),
                    e.getField("confidence").alias("confidence")))


def detect_markers(elements: DataFrame, marker: RecordMarker,
                   output: str = "ro_number") -> DataFrame:
    """Add the record number of marker elements (NULL elsewhere) to element rows."""
    return elements.withColumn(
        output, marker.number(F.col("element_type"), F.col("element_content")))


def forward_fill(df: DataFrame, column: str, partition_by: list[str],
                 order_by: list[str], output: str | None = None) -> DataFrame:
    """Give each row the latest non-null ``column`` at or before it in its partition.

    A running window; Spark sorts each partition once and streams the frame,
    spilling when a partition is larger than memory.
    """
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(output or column, F.last(column, ignorenulls=True).over(w))


def drop_boilerplate(df: DataFrame, key: str = "ro_number",
                     drop_types: tuple[str, ...] = ("page_footer",)) -> DataFrame:
    """Remove elements before the first marker, of a dropped or NULL type, or without content."""
    return df.where(F.col(key).isNotNull() & F.col("element_type").isNotNull()
                    & ~F.col("element_type").isin(*drop_types)
                    & F.col("element_content").isNotNull())


def assemble_records(df: DataFrame, keys: list[str], order_by: list[str],
                     content: str = "element_content", sep: str = "\n",
                     output: str = "ro_content") -> DataFrame:
    """Join each record's element texts, in element order, into one string."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_by],
                                                   F.col(content).alias("_text"))))
    return (df.groupBy(*keys)
            .agg(F.array_join(F.transform(ordered, lambda s: s.getField("_text")), sep)
                 .alias(output)))


def record_markers(parsed: DataFrame, marker: RecordMarker,
                   number_column: str = "ro_number") -> DataFrame:
    """One row per marker element: ``path, element_id, <number>, page_id``."""
    rows = explode_elements(parsed)
    return (rows.where(marker.matches(F.col("element_type"), F.col("element_content")))
            .select("path", "element_id",
                    marker.number(F.col("element_type"), F.col("element_content"))
                    .alias(number_column),
                    "page_id"))


def element_type_profile(parsed: DataFrame) -> DataFrame:
    """Per file and element type: elements, elements without content, distinct pages."""
    return (explode_elements(parsed)
            .groupBy("path", "element_type")
            .agg(F.count(F.lit(1)).alias("n_elements"),
                 F.count_if(F.col("element_content").isNull()).alias("n_null_content"),
                 F.count_distinct("page_id").alias("n_pages")))
