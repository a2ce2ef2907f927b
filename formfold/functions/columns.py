"""Helpers for column expressions that feed higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are computed once per row, whatever reads them.

    The optimizer merges adjacent projections and inlines a column that is
    referenced only once.  When that one reference sits inside a lambda
    (``transform``, ``filter``), the inlined expression is re-evaluated for
    every array element.  Exposing the columns through a one-element
    ``inline`` generator keeps them as computed values: projections are not
    merged across a generator.  The generator is narrow and adds no shuffle.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*[F.col(c) for c in df.columns if c not in exprs], F.inline(packed))
