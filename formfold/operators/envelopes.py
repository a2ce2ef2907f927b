"""Envelope filtering and flattening into the published order, line and part tables.

A row is *kept* when its envelope is NULL, or parses and carries no error
(``error_message`` absent or JSON null).  Every other row is a *failure*.
Kept and failed rows partition the input.  The three published tables are
independent projections of the kept rows (no shuffle); store the envelope
table once before fanning out so extraction is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.functions.envelope import leaf, read_json
from formfold.operators.schema import level_at, raw_type, scalar_fields, with_envelope
from formfold.presets import REPAIR_ORDER_SCHEMA, REPAIR_ORDERS, LayoutPreset

#: Published names of response fields whose schema name differs.
RESPONSE_RENAMES = {"year": "vehicle_year", "description": "part_description"}


def _fields(path: tuple[str, ...], exclude: tuple[str, ...] = ()) -> tuple:
    """``(published name, response name, kind)`` of one level of the repair-order schema."""
    return tuple((RESPONSE_RENAMES.get(n, n), n, kind)
                 for n, kind in scalar_fields(level_at(REPAIR_ORDER_SCHEMA, path))
                 if n not in exclude)


# Fields of an order, a service line and a part, in schema order.
ORDER_FIELDS = _fields((), exclude=("ro_number",))
LINE_FIELDS = _fields(("service_lines",))
PART_FIELDS = _fields(("service_lines", "parts"))


def _kept_predicate(column: str = "extracted"):
    return F.col(column).isNull() | (F.col("_parsed") & F.col("_error").isNull())


def successful(df: DataFrame, schema=REPAIR_ORDER_SCHEMA, column: str = "extracted") -> DataFrame:
    """Rows whose envelope is NULL or parses without an error message."""
    return with_envelope(df, schema, column).where(_kept_predicate(column))


def failures(df: DataFrame, column: str = "extracted") -> DataFrame:
    """``path, ro_number, error_message`` of envelopes that are unparseable or report an
    error; ``error_message`` is NULL for unparseable text."""
    return (with_envelope(df, REPAIR_ORDER_SCHEMA, column).where(~_kept_predicate(column))
            .select("path", "ro_number",
                    F.when(F.col("_parsed"), F.col("_error")).alias("error_message")))


def _leaves(node: str, fields):
    return [leaf(F.col(node)[src]["value"], kind).alias(out) for out, src, kind in fields]


def flatten_level(extracted: DataFrame, schema, path: tuple[str, ...] = (),
                  carry: dict[str, tuple[str, ...]] | None = None,
                  exclude: tuple[str, ...] = (), renames: dict | None = None,
                  file_column: str | None = None, key: str = "ro_number",
                  column: str = "extracted", position: str | None = None) -> DataFrame:
    """One typed row per item at ``path`` of every kept envelope, driven by ``schema``.

    ``path`` names nested arrays from the top of the response (empty: one row
    per envelope).  Scalars of the reached level become columns in schema
    order, typed by the strict value rules; ``carry`` maps an array name to
    fields of its items that are copied onto the rows below it.  Absent, null,
    non-array or empty arrays give no rows.  With ``file_column`` the
    envelope's ``path`` is added under that name, and with ``position`` the item's place
    in its array, from 1.
    """
    renames = renames or {}
    carry = carry or {}
    rows = successful(extracted, schema, column).select(
        key, F.col("path").alias("_path"), F.col("_response").alias("_node"))
    carried: list[str] = []
    level = level_at(schema, ())

    def columns(names):
        kinds = dict(scalar_fields(level))
        return _leaves("_node", [(renames.get(n, n), n, kinds[n]) for n in names])

    for depth, name in enumerate(path):
        lifted = carry.get(name, ())
        rows = rows.select(key, "_path", *carried, *columns(lifted),
                           F.posexplode(F.col("_node")[name]).alias("_pos", "_item"))
        carried += [renames.get(c, c) for c in lifted]
        level = level_at(schema, path[:depth + 1])
        item = raw_type({"type": "object", "properties": level})
        rows = rows.select(key, "_path", "_pos", *carried,
                           read_json(F.col("_item"), item).alias("_node"))
    leaves = columns([n for n, _ in scalar_fields(level) if n not in exclude])
    extra = [F.col("_path").alias(file_column)] if file_column else []
    place = [(F.col("_pos") + 1).alias(position)] if position else []
    return rows.select(key, *place, *carried, *leaves, *extra)


def published_tables(extracted: DataFrame, preset: LayoutPreset = REPAIR_ORDERS
                     ) -> dict[str, DataFrame]:
    """The preset's published tables by name, flattened from its envelopes."""
    renames = {field: column for column, field in preset.response_names.items()}
    return {t.name: flatten_level(extracted, preset.schema_json, t.level, t.carry,
                                  exclude=(preset.number_column,), renames=renames,
                                  file_column=t.file_column, key=preset.number_column,
                                  position=t.position)
            for t in preset.published}


def flatten_orders(extracted: DataFrame, column: str = "extracted") -> DataFrame:
    """One typed header row per kept envelope; the chunk's order number and file are used."""
    return flatten_level(extracted, REPAIR_ORDER_SCHEMA, exclude=("ro_number",),
                         renames=RESPONSE_RENAMES, file_column="source_file", column=column)


def flatten_lines(extracted: DataFrame, column: str = "extracted") -> DataFrame:
    """One typed row per service line of every kept envelope (no file column)."""
    return flatten_level(extracted, REPAIR_ORDER_SCHEMA, ("service_lines",),
                         renames=RESPONSE_RENAMES, column=column)


def flatten_parts(extracted: DataFrame, column: str = "extracted") -> DataFrame:
    """One typed row per part of every line, with its line's number, op code and technician."""
    return flatten_level(extracted, REPAIR_ORDER_SCHEMA, ("service_lines", "parts"),
                         carry={"parts": ("line_number", "op_code", "technician")},
                         renames=RESPONSE_RENAMES, column=column)


def field_coverage(extracted: DataFrame, column: str = "extracted") -> DataFrame:
    """Per order-level field: envelopes with a usable value and without, over the
    parseable error-free envelopes."""
    env = with_envelope(extracted, REPAIR_ORDER_SCHEMA, column)
    ok = env.where(F.col(column).isNotNull() & _kept_predicate(column))
    aggs = [F.count_if(leaf(F.col("_response")[src]["value"], kind).isNotNull()).alias(src)
            for _, src, kind in ORDER_FIELDS]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    wide = ok.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(src).alias("field"), F.col(src).alias("n_usable"),
                              (F.col("_n") - F.col(src)).alias("n_missing"))
                     for _, src, _k in ORDER_FIELDS])
    return wide.select(F.inline(rows))


def upsert_by_file(existing: DataFrame, new_rows: DataFrame, batch_files: DataFrame,
                   file_column: str = "source_file") -> DataFrame:
    """Rows of ``existing`` from files outside ``batch_files``, plus all of ``new_rows``.

    A reprocessed file loses every old row, even order numbers it no longer
    holds (and all of them when none of its records extracted); applying the
    same batch twice gives the same table.
    """
    batch_files = batch_files.select(F.col(batch_files.columns[0]).alias(file_column)).distinct()
    kept = existing.join(batch_files, file_column, "left_anti").select(*existing.columns)
    return kept.unionByName(new_rows.select(*existing.columns))


def envelope_headers(extracted: DataFrame, column: str = "extracted") -> DataFrame:
    """``path, ro_number``, the typed header fields and ``error_message`` of every
    envelope, failed ones included (their fields are still read)."""
    env = with_envelope(extracted, REPAIR_ORDER_SCHEMA, column)
    return env.select("path", "ro_number", *_leaves("_response", ORDER_FIELDS),
                      F.col("_error").alias("error_message"))
