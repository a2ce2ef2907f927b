"""Vector columns: which rows can be compared, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether no component is null, infinite or not a number; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of doubles; a shorter list ends in zeros."""
    lists = pa.array([], column.type) if len(column) == 0 else \
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(lists.value_lengths(), dtype=np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out
