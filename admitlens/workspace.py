"""Where jobs put the tables and files they write.

Jobs that must write (prepared tables, count files, stream state) put their
output under the cluster's shared checkpoint folder, which the session names in
``spark.checkpoint.dir``.  The folder is read from the session and never
replaced.  Only a session running in local mode without that setting gets a
fresh folder of its own, because there the machine's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Raises when a cluster session has no ``spark.checkpoint.dir``: a folder on
    one machine would not be visible to the executors of the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="admitlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write intermediate tables "
        "need a folder that every executor can reach"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root, named after its purpose."""
    return f"{shared_root(spark)}/admitlens/{purpose}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def require_exists(spark: SparkSession, path: str) -> None:
    """Fail early, with the path in the message, when an input is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


__all__ = ["shared_root", "fresh_dir", "exists", "require_exists"]
