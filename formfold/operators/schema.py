"""Extraction schemas: the JSON a user writes, as Spark types and flattening plans.

An extraction schema is a bare map of fields, each ``{"type": ...}`` with an
optional ``description``; ``array`` fields carry ``items`` and ``object``
items carry ``properties``.  Types map as ``string`` -> STRING, ``integer``
-> INT, ``number`` -> DOUBLE, ``array`` -> ARRAY, ``object`` -> STRUCT.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from formfold.functions.columns import evaluate_once
from formfold.functions.envelope import (is_json, json_text, leaf, read_json, text_leaf, with_end,
                                         with_marked_numbers)

SCALAR_TYPES = {"string": StringType(), "integer": IntegerType(), "number": DoubleType()}
#: Leaf kinds used by the strict value rules, per schema type.
KINDS = {"string": "text", "integer": "int", "number": "amount"}


def _load(schema) -> dict:
    return json.loads(schema) if isinstance(schema, str) else schema


def _properties(spec: dict) -> dict:
    return spec.get("properties", spec) if spec.get("type") == "object" else spec


def to_struct(schema) -> StructType:
    """The typed record a schema describes (scalars unwrapped)."""
    def convert(spec: dict) -> DataType:
        kind = spec.get("type")
        if kind in SCALAR_TYPES:
            return SCALAR_TYPES[kind]
        if kind == "array":
            return ArrayType(convert(spec["items"]))
        if kind == "object":
            return StructType([StructField(n, convert(s)) for n, s in spec["properties"].items()])
        raise ValueError(f"unsupported schema type: {kind!r}")
    fields = _load(schema)
    return StructType([StructField(n, convert(s)) for n, s in fields.items()])


def scalar_fields(level: dict) -> list[tuple[str, str]]:
    """``(name, kind)`` of the scalar fields of one schema level, in schema order."""
    return [(n, KINDS[s["type"]]) for n, s in level.items() if s.get("type") in KINDS]


def level_at(schema, path: tuple[str, ...]) -> dict:
    """The field map of the array items reached by following ``path`` from the top."""
    level = _load(schema)
    for name in path:
        level = _properties(level[name]["items"])
    return level


def raw_type(spec: dict) -> DataType:
    """How a wrapped value is read from JSON: leaves as text, array items as JSON text.

    Items are read one by one later, so that one odd item does not void its array.
    """
    kind = spec.get("type")
    if kind in SCALAR_TYPES:
        return StructType([StructField("value", StringType())])
    if kind == "array":
        return ArrayType(StringType())
    if kind == "object":
        return StructType([StructField(n, raw_type(s)) for n, s in spec["properties"].items()])
    raise ValueError(f"unsupported schema type: {kind!r}")


def with_envelope(df: DataFrame, schema, column: str = "extracted") -> DataFrame:
    """Add ``_parsed`` (the text is JSON), ``_error`` (the error message as text) and
    ``_response`` (fields of ``schema`` as ``raw_type`` reads them)."""
    response = raw_type({"type": "object", "properties": _load(schema)})
    whole = StructType([StructField("error_message", StringType()), StructField("response", response)])
    # Each step stands apart, so that filters and columns share what it read.
    marked = evaluate_once(df, _marked=with_marked_numbers(json_text(df, column)))
    read = evaluate_once(marked, _items=with_end(F.col("_marked")), _whole=read_json(F.col("_marked"), whole))
    parsed, found = is_json(F.col("_items")), F.col("_whole")
    return evaluate_once(read.select(*df.columns, parsed.alias("_parsed"), "_whole"),
                         _error=F.when(F.col("_parsed"), text_leaf(found["error_message"])),
                         _response=F.when(F.col("_parsed"), found["response"])).drop("_whole")


def typed_value(raw: Column, spec: dict) -> Column:
    """The typed form of a value that was read as ``raw_type(spec)``."""
    kind = spec.get("type")
    if kind in KINDS:
        return leaf(raw["value"], KINDS[kind])
    if kind == "array":
        item = spec["items"]
        items = F.transform(raw, lambda text: read_json(text, raw_type(item)))
        return F.transform(items, lambda x: typed_value(x, item))
    return F.struct(*[typed_value(raw[n], s).alias(n) for n, s in spec["properties"].items()])


def typed_responses(extracted: DataFrame, schema, column: str = "extracted") -> DataFrame:
    """``path, ro_number, error_message, response``: each envelope's response read into
    the typed record of ``schema`` (one nested struct per row, failures kept)."""
    keys = [c for c in extracted.columns if c != column]
    record = typed_value(F.col("_response"), {"type": "object", "properties": _load(schema)})
    return with_envelope(extracted, schema, column).select(
        *keys, F.col("_error").alias("error_message"), record.alias("response"))
