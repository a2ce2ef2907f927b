"""Tables that change together, in one step.

Every write goes to new folders.  A small numbered pointer file then names the folders that
make up the tables, and readers follow the newest pointer.  The file is written under another
name and renamed, so it appears whole or not at all: readers see all tables of one state,
whatever breaks off before.  Folders that no pointer names are never read.

Tables can be dealt to buckets by a key such as the source file.  A merge then rewrites only
the buckets that hold changed keys, and the new pointer names the other folders again.  Old
folders stay for readers that still use them; :func:`unused_folders` lists what can go.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of a table that is merged by key.  One bucket is the least that a merge rewrites.
BUCKETS = 64
_POINTERS, _BUCKET = "_pointers", "_bucket"


def _files(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names directly below ``folder``; none if it does not exist."""
    system, place = _files(spark, folder)
    return [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []


def bytes_in(spark: SparkSession, folder: str) -> int:
    """Size of all files below ``folder``."""
    system, place = _files(spark, folder)
    return system.getContentSummary(place).getLength()


def create_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a file whole; an error if it exists."""
    jvm = spark.sparkContext._jvm
    system, place = _files(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(place.getParent(), f"_{uuid.uuid4().hex}")
    out = system.create(draft, False)
    out.write(text.encode())
    out.close()
    kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kinds, 1)
    how[0] = kinds.NONE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), system.getConf()) \
        .rename(draft, place, how)


def read_text(spark: SparkSession, path: str) -> str:
    system, place = _files(spark, path)
    stream = system.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def numbered(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the files that :func:`create_once` made in ``folder`` under a number."""
    return sorted(int(n) for n in names_in(spark, folder) if n.isdigit())


@dataclass(frozen=True)
class Snapshot:
    """All tables of a root folder as one pointer names them; number 0 has none.

    ``tables`` maps a name to the schema and the folders of its rows, by bucket.
    """

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, dict]

    def table(self, name: str, buckets: set[str] | None = None) -> DataFrame:
        """The rows of a table, of some of its buckets if given."""
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        folders = [f"{self.root}/{f}" for b, f in entry["folders"].items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders \
            else self.spark.createDataFrame([], schema)


def current(spark: SparkSession, root: str) -> Snapshot:
    """What readers see now."""
    root = root.rstrip("/")
    newest = max(numbered(spark, f"{root}/{_POINTERS}"), default=0)
    named = json.loads(read_text(spark, f"{root}/{_POINTERS}/{newest:010d}")) if newest else {}
    return Snapshot(spark, root, newest, named)


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(base: Snapshot, tables: dict[str, DataFrame], key: str | None) -> dict[str, dict]:
    """Write tables side by side into a new folder."""
    made = f"write={uuid.uuid4().hex}"

    def write(item: tuple[str, DataFrame]) -> dict:
        name, df = item
        folder = f"{made}/{name}.parquet"
        entry = {"schema": df.schema.jsonValue(), "folders": {"": folder}}
        if key:
            df.withColumn(_BUCKET, bucket_of(F.col(key))).hint("rebalance", _BUCKET) \
                .write.partitionBy(_BUCKET).parquet(f"{base.root}/{folder}")
            found = [n for n in names_in(base.spark, f"{base.root}/{folder}") if n.startswith(_BUCKET)]
            entry["folders"] = {n.partition("=")[2]: f"{folder}/{n}" for n in found}
        else:
            df.write.parquet(f"{base.root}/{folder}")
        return entry

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return dict(zip(tables, pool.map(write, tables.items()), strict=True))


def _switch(base: Snapshot, tables: dict[str, dict]) -> Snapshot:
    """Point readers to ``tables``; an error if another pointer has followed ``base``."""
    create_once(base.spark, f"{base.root}/{_POINTERS}/{base.number + 1:010d}", json.dumps(tables))
    return Snapshot(base.spark, base.root, base.number + 1, tables)


def replace_tables(base: Snapshot, tables: dict[str, DataFrame], key: str | None = None) -> Snapshot:
    """Replace ``tables`` together; other tables of the root stay.

    With ``key``, a column of all of them, they can be merged later.
    """
    return _switch(base, base.tables | _write(base, tables, key))


def merge_tables(base: Snapshot, tables: dict[str, DataFrame], changed: DataFrame, key: str) -> Snapshot:
    """Replace the rows of the ``changed`` keys in all ``tables`` by the rows given.

    ``changed`` has the column ``key``, and others if only rows that agree in them too are to be
    replaced.  A changed key without new rows loses its old ones.  Buckets without a changed key
    are not read.  Merging the same rows twice gives the same tables.
    """
    touched = {str(r[0]) for r in changed.select(bucket_of(F.col(key))).distinct().collect()}
    if not touched:
        return base
    changed = changed.distinct()

    def merged(name: str, rows: DataFrame) -> DataFrame:
        if name not in base.tables:
            return rows
        old = base.table(name, touched)
        return old.join(changed, changed.columns, "left_anti").select(*old.columns) \
            .unionByName(rows.select(*old.columns))

    written = _write(base, {name: merged(name, rows) for name, rows in tables.items()}, key)
    for name, entry in written.items():
        old = base.tables.get(name, {"folders": {}})["folders"]
        entry["folders"] = {b: f for b, f in old.items() if b not in touched} | entry["folders"]
    return _switch(base, base.tables | written)


def unused_folders(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """Write folders that none of the last ``keep`` pointers names.

    They belong to replaced states, or to writes that broke off or are still running.  Remove
    them, once no reader or writer needs them, with the tools of your storage.
    """
    root = root.rstrip("/")
    last = numbered(spark, f"{root}/{_POINTERS}")[-keep:]
    named = {f.partition("/")[0] for n in last
             for entry in json.loads(read_text(spark, f"{root}/{_POINTERS}/{n:010d}")).values()
             for f in entry["folders"].values()}
    return sorted(f"{root}/{n}" for n in names_in(spark, root) if n.startswith("write=") and n not in named)
