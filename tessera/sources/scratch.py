"""Folders for the jobs' own intermediate and output data.

Jobs that land files (CSV round trips, JSON sinks, versioned tables built from
change batches) write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach what another wrote and a
lost executor loses nothing. Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a folder on Hadoop's default file system is made and
    registered. If that file system is the machine's own, this works in local mode only:
    on a cluster the executors would not see the folder, so it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    hadoop = context._jvm.org.apache.hadoop.fs
    conf = context._jsc.hadoopConfiguration()
    files = hadoop.FileSystem.get(conf)
    if files.getUri().getScheme() == "file" and not (context.master == "local" or context.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = hadoop.Path(conf.get("hadoop.tmp.dir"), f"tessera-checkpoints-{uuid.uuid4().hex}")
    context.setCheckpointDir(files.makeQualified(folder).toString())
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, below the shared root."""
    return f"{shared_root(spark)}/tessera/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
