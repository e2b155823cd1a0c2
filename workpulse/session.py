"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder every executor can reach, used for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when the session sets it, else the context's
    checkpoint folder. Only a local-mode session with neither gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not folder:
        folder = context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        folder = tempfile.mkdtemp(prefix="workpulse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """Stable folder for one job's outputs under the shared folder.

    The same job over the same inputs maps to the same folder, so a rerun
    replaces or resumes its earlier output instead of starting a new copy. The
    library version is part of the identity, so a stream restarted after an
    upgrade never resumes from state written in another layout.
    """
    from workpulse import __version__

    key = "\x1f".join((__version__,) + identity)
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/workpulse/{job}/{digest}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table stored as several files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(file_system.exists(hadoop_path) and file_system.getFileStatus(hadoop_path).isDirectory())


def claim_path(spark: SparkSession, path: str) -> bool:
    """Create an empty file in one step; False when it exists already."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path.getParent())
    return bool(file_system.createNewFile(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(file_system.exists(hadoop_path))
