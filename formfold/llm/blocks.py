"""Documents packed into blocks of several megabytes, one row each.

Work that needs an answer from the whole corpus (which strings occur elsewhere, how a word
is encoded) asks once per block instead of once per document or occurrence.  That bounds
what a frequent string or word can send to one place by the number of blocks.  Blocks are
stored, so later steps find the same documents in them even after executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formfold.session import ship_package

BLOCK_BYTES = 16 << 20
_FIELDS = "block long, ids array<long>, ends array<long>, data binary, n_bytes long"


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """``block, ids, ends, data, n_bytes, rest``: whole texts end to end, compressed.

    ``rest`` holds the columns named in ``carry``, a struct for each text.  A null text is empty.  A document larger than a block is a block of its own.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
                       F.struct(*(carry or [F.lit(0).alias("_")])).alias("rest"))
    schema = StructType.fromDDL(_FIELDS).add("rest", ArrayType(rows.schema["rest"].dataType))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=3).compress
        base, made = TaskContext.get().partitionId() << 32, 0
        ids, texts, rest, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts])
            return pa.RecordBatch.from_arrays(
                [pa.array([base + made]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([squeeze(b"".join(texts))], pa.binary()),
                 pa.array([size]),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(rest))],
                names=["block", "ids", "ends", "data", "n_bytes", "rest"])

        for batch in batches:
            for at, id_ in enumerate(batch.column("id").to_pylist()):
                text = batch.column("text")[at].as_py()
                if texts and size + len(text) > block_bytes:
                    yield row()
                    ids, texts, rest, size, made = [], [], [], 0, made + 1
                ids.append(id_)
                texts.append(text)
                rest.append(batch.column("rest")[at:at + 1])
                size += len(text)
        if texts:
            yield row()

    return rows.mapInArrow(packed, schema)


def unpack(data: pa.Scalar) -> np.ndarray:
    """The texts of a block's ``data`` as one array of bytes."""
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), dtype=np.uint8)
