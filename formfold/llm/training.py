"""Bounded, reproducible samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def fold(doc_id: Column, folds: int = 4) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of every non-null label, all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample.
    One count per label is the only thing that reaches Spark's driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[label]),
                       min(_STEPS, -(-per_label * _STEPS // r["count"]))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS)) < share)
