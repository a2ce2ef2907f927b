"""Field extraction from record chunks with layout rules.

The rule backend compiles a :class:`~formfold.presets.LayoutPreset` into
column expressions: header fields from the first labelled cell of the chunk,
numbered blocks (service lines) as slices of the chunk's cells, and item
lines inside each block.  Parts attach to their own line because they are
read from that line's block only, and order totals never leak into a line
because a block ends at the totals line.

:func:`extract_envelopes` packs the same values into the nested envelope
``{"error_message": ..., "response": {field: {"value": ...}, ...}}`` used
by model backends, so the flattening step treats both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formfold.functions.layout import (Field, field_values, has_label, lines_starting,
                                       typed, value_in, with_blocks, with_layout)
from formfold.functions.values import strict_int
from formfold.presets import LayoutPreset

MISSING_REQUIRED = "required field missing: "


def _cells() -> tuple[Column, Column]:
    """The laid-out chunk's label and value arrays."""
    return F.col("_labels"), F.col("_values")


def _required_error(preset: LayoutPreset) -> Column:
    """Error text naming the first missing required label, else NULL."""
    labels, _ = _cells()
    err = F.lit(None).cast("string")
    for label in reversed(preset.required):
        err = F.when(~has_label(labels, label), F.lit(MISSING_REQUIRED + label)).otherwise(err)
    return err


def _complete(chunks: DataFrame, preset: LayoutPreset) -> DataFrame:
    """Laid-out chunks that hold every required label."""
    staged = with_layout(chunks, preset.content_column)
    labels, _ = _cells()
    ok = F.lit(True)
    for label in preset.required:
        ok = ok & has_label(labels, label)
    return staged.where(ok) if preset.required else staged


def extract_headers(chunks: DataFrame, preset: LayoutPreset) -> DataFrame:
    """One row per chunk: the header fields and ``error_message`` (set exactly when a
    required label is missing; the other fields are still filled)."""
    staged = with_layout(chunks, preset.content_column)
    return staged.select("path", preset.number_column,
                         *field_values(*_cells(), preset.header),
                         _required_error(preset).alias("error_message"))


def _block_rows(chunks: DataFrame, preset: LayoutPreset) -> DataFrame:
    staged = with_blocks(_complete(chunks, preset), preset.block_opener,
                         preset.block_end_label, preset.item_first_cell)
    return staged.select("path", preset.number_column, F.explode("_blocks").alias("_b"))


def extract_blocks(chunks: DataFrame, preset: LayoutPreset) -> DataFrame:
    """One row per numbered block (service line) of every complete chunk."""
    b = F.col("_b")
    return _block_rows(chunks, preset).select(
        "path", preset.number_column,
        strict_int(b.getField("key")).alias(preset.block_key),
        *field_values(b.getField("labels"), b.getField("values"), preset.block_fields))


def _item_struct(fields: tuple[Field, ...], rename: dict | None = None):
    rename = rename or {}

    def item(span: Column) -> Column:
        return F.struct(*[typed(value_in(span.getField("labels"), span.getField("values"),
                                         f.label), f.kind).alias(rename.get(f.name, f.name))
                          for f in fields])
    return item


def extract_block_items(chunks: DataFrame, preset: LayoutPreset,
                        carry: tuple[str, ...] = ("op_code", "technician")) -> DataFrame:
    """One row per item line inside a block, with the block's key and ``carry`` fields."""
    carried = [f for f in preset.block_fields if f.name in carry]
    b = F.col("_b")
    items = F.transform(b.getField("items"), _item_struct(preset.item_fields))
    rows = _block_rows(chunks, preset).select(
        "path", preset.number_column,
        strict_int(b.getField("key")).alias(preset.block_key),
        *field_values(b.getField("labels"), b.getField("values"), carried),
        F.explode(items).alias("_item"))
    return rows.select("path", preset.number_column, preset.block_key,
                       *[f.name for f in carried], "_item.*")


def extract_items(chunks: DataFrame, preset: LayoutPreset,
                  seq_column: str = "item_seq") -> DataFrame:
    """One row per item line of a chunk (no blocks), numbered from 1 in chunk order."""
    staged = _complete(chunks, preset)
    items = F.transform(lines_starting(preset.item_first_cell), _item_struct(preset.item_fields))
    return (staged.select("path", preset.number_column,
                          F.posexplode(items).alias("_pos", "_item"))
            .select("path", preset.number_column,
                    (F.col("_pos") + 1).cast("int").alias(seq_column), "_item.*"))


def reconcile_item_totals(chunks: DataFrame, preset: LayoutPreset, total_label: str,
                          amount_label: str, tolerance: float = 0.01) -> DataFrame:
    """Records whose printed total differs from the sum of their item amounts.

    ``path, <number>, n_items, stated_total, summed, delta``; ``summed`` skips
    unreadable amounts and records without a readable amount never appear.  A
    missing total counts as 0 in the test and leaves ``delta`` NULL.  Worked
    out inside each chunk's row: no shuffle.
    """
    staged = with_layout(chunks, preset.content_column)
    labels, values = _cells()
    amounts = F.filter(F.transform(lines_starting(preset.item_first_cell), lambda span: typed(
        value_in(span.getField("labels"), span.getField("values"), amount_label), "amount")),
        lambda a: a.isNotNull())
    summed = F.when(F.size(amounts) > 0,
                    F.aggregate(amounts, F.lit(0.0), lambda acc, a: acc + a))
    stated = typed(value_in(labels, values, total_label), "amount")
    n_items = F.size(lines_starting(preset.item_first_cell))
    rows = staged.select("path", preset.number_column, n_items.alias("n_items"),
                         stated.alias("stated_total"), summed.alias("_summed"))
    gap = F.coalesce(F.col("stated_total"), F.lit(0.0)) - F.col("_summed")
    return (rows.where(F.col("_summed").isNotNull() & (F.abs(gap) > tolerance))
            .select("path", preset.number_column, "n_items", "stated_total",
                    F.round("_summed", 2).alias("summed"),
                    F.round(F.col("stated_total") - F.col("_summed"), 2).alias("delta")))


# --------------------------------------------------------------------------- envelopes

def _wrapped(value: Column, name: str) -> Column:
    return F.struct(value.alias("value")).alias(name)


def _is_total(f: Field) -> bool:
    return f.name.startswith("total_") or f.name == "sales_tax"


def extract_envelopes(chunks: DataFrame, preset: LayoutPreset) -> DataFrame:
    """``path, <number>, extracted``: one JSON envelope per chunk, failures kept.

    The response mirrors the preset's extraction schema, with every scalar
    wrapped as ``{"value": x}``.  Block items nest inside their block.
    """
    staged = with_layout(chunks, preset.content_column)
    if preset.block_opener:
        staged = with_blocks(staged, preset.block_opener, preset.block_end_label,
                             preset.item_first_cell)

    names = preset.response_names

    def header(f: Field) -> Column:
        return _wrapped(typed(value_in(*_cells(), f.label), f.kind), names.get(f.name, f.name))

    response = [_wrapped(F.col(preset.number_column), preset.number_column)]
    response += [header(f) for f in preset.header if not _is_total(f)]
    if preset.block_opener:
        def line(b: Column) -> Column:
            labels, values = b.getField("labels"), b.getField("values")
            body = [_wrapped(strict_int(b.getField("key")), preset.block_key)]
            body += [_wrapped(typed(value_in(labels, values, f.label), f.kind),
                              names.get(f.name, f.name)) for f in preset.block_fields]
            if preset.item_first_cell:
                items = F.transform(b.getField("items"), lambda span: F.struct(*[
                    _wrapped(typed(value_in(span.getField("labels"), span.getField("values"),
                                            p.label), p.kind), names.get(p.name, p.name))
                    for p in preset.item_fields]))
                body.append(items.alias(preset.item_array))
            return F.struct(*body)
        response.append(F.transform("_blocks", line).alias(preset.block_array))
    elif preset.item_first_cell:
        items = F.transform(lines_starting(preset.item_first_cell), lambda span: F.struct(*[
            _wrapped(typed(value_in(span.getField("labels"), span.getField("values"), f.label),
                           f.kind), names.get(f.name, f.name)) for f in preset.item_fields]))
        response.append(items.alias(preset.item_array))
    response += [header(f) for f in preset.header if _is_total(f)]
    envelope = F.struct(_required_error(preset).alias("error_message"),
                        F.struct(*response).alias("response"))
    return staged.select("path", preset.number_column, F.to_json(envelope).alias("extracted"))



def extract_fields(chunks: DataFrame, preset: LayoutPreset, backend=None,
                   instructions: str | None = None) -> DataFrame:
    """``path, <number>, extracted``: fill the preset's schema from every chunk.

    Without ``backend`` the layout rules run as column expressions.  A
    ``backend`` is a factory of model callables ``(text, schema, instructions)
    -> response``, created once per partition and called once per chunk.
    Either way failures stay in the envelope, one per row.
    """
    if backend is None:
        return extract_envelopes(chunks, preset)
    from formfold.operators.backends import extract_with_backend
    return extract_with_backend(chunks, backend, preset.schema_json, instructions,
                                text_column=preset.content_column,
                                keys=("path", preset.number_column))
