"""Session settings and the shared scratch folder used by jobs that store tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit every job in this package.  Adaptive execution re-plans
#: joins and coalesces shuffle partitions at run time and splits skewed join
#: partitions; timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows of whole files are large; keep Arrow batches to Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "formfold",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it
    must be set: a folder on the driver's own disk would be invisible to the
    executors.  Only a local session (as in tests) gets a fresh folder, which is
    registered so that later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             f"executors share; this session runs on {sc.master}")
        root = tempfile.mkdtemp(prefix="formfold-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


class Stored:
    """Intermediate tables of one job run, kept in the shared checkpoint folder.

    A step that several later steps read, or that ends a round of an iteration,
    is written once and read back: lineage ends there, a lost executor costs no
    earlier step, and size estimates start afresh from the files.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._made = 0

    def __call__(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Store ``df``, in a folder for each value of the column ``by`` if given."""
        self._made += 1
        path = f"{self.root}/{self._made:04d}"
        df.write.parquet(path, partitionBy=by)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, keep: int) -> None:
        """Remove all but the last ``keep`` tables that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for k in range(1, self._made - keep + 1):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{k:04d}")
            path.getFileSystem(conf).delete(path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs accept a Spark path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package.

    Steps that run Python on the executors (model backends, file checks)
    pickle references to this package's functions.  Workers find the package
    when it is installed on the executors; otherwise the folder that holds it is
    added to the workers' ``PYTHONPATH`` through the context's environment,
    which every later Python function carries to its workers.
    """
    import formfold

    root = os.path.dirname(os.path.dirname(os.path.abspath(formfold.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
