"""Reviewers' corrections, applied again after every refresh.

A correction names a row and a column, the value that its reviewer saw and the value that is
right.  Refreshed rows start from what was extracted, so the corrections of a value are applied
in their order; one that finds another value than its reviewer saw is a conflict and changes
nothing.  The corrections themselves are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of a corrections table besides the key columns of the rows.
CORRECTION_COLUMNS = ("column_name", "number", "seen", "corrected")


def _follow(value: Column, steps: Column) -> Column:
    """What ``steps`` make of ``value``: the value, the numbers applied and those in conflict."""
    none = F.array().cast("array<long>")
    start = F.struct(value.alias("value"), none.alias("applied"), none.alias("conflicts"))

    def step(state: Column, c: Column) -> Column:
        fits = state["value"].eqNullSafe(c["seen"])
        number = F.array(c["number"])
        return F.struct(F.when(fits, c["corrected"]).otherwise(state["value"]).alias("value"),
                        F.when(fits, F.concat(state["applied"], number)).otherwise(state["applied"]).alias("applied"),
                        F.when(fits, state["conflicts"]).otherwise(F.concat(state["conflicts"], number))
                        .alias("conflicts"))

    return F.aggregate(F.coalesce(steps, F.array().cast("array<struct<number:bigint,seen:string,corrected:string>>")),
                       start, step)


def apply_corrections(rows: DataFrame, corrections: DataFrame, keys: tuple[str, ...],
                      column: str) -> DataFrame:
    """``rows`` with the text ``column`` corrected, and the numbers of the corrections that
    were ``applied`` and that are in conflict (``conflicts``), as arrays.

    ``corrections`` has the key columns and :data:`CORRECTION_COLUMNS`.  Other columns stay as
    they are; corrections of rows that no longer exist wait until they return.
    """
    steps = corrections.where(F.col("column_name") == column).groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(F.col("number").cast("long").alias("number"), "seen", "corrected"))).alias("_steps"))
    done = rows.join(steps, list(keys), "left").withColumn("_done", _follow(F.col(column), F.col("_steps")))
    return done.select(*[F.col("_done.value").alias(c) if c == column else c for c in rows.columns],
                       "_done.applied", "_done.conflicts")


def conflicts(corrected: DataFrame, corrections: DataFrame, keys: tuple[str, ...], column: str) -> DataFrame:
    """The corrections that no longer fit, with the ``found`` value after all others."""
    open_ = corrected.select(*keys, F.col(column).alias("found"), F.explode("conflicts").alias("number"))
    return corrections.where(F.col("column_name") == column).join(open_, [*keys, "number"])
