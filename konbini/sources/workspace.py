"""Shared working folders for written results and lineage cuts.

On a cluster every executor must see the folder, so the root is the
shared location the session names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary folder
(and registers it as its checkpoint directory).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "konbini"


def work_root(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="konbini-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of ``name``."""
    return f"{work_root(spark)}/{_SUBFOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return it read back.

    The read-back DataFrame has no lineage, so later actions neither
    recompute the plan nor depend on executors that may be gone.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (hidden files skipped)."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (failing if it exists)."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, False).close()
