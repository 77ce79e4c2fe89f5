"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, in ascending order."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``. Unlike :func:`glob`, this does not fetch paths from the JVM."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def get_partition_columns(df: DataFrame) -> list[str]:
    """Infer the partition columns of ``df`` from the ``name=value`` directories in its input file paths."""
    paths = df._jdf.inputFiles()
    return re.findall(r"/([^/=]+)=", paths[0]) if len(paths) else []


def read_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(
    spark: SparkSession, path: str, text: str = "", replace: bool = False
) -> None:
    """Write a small text file. Fail if it already exists, unless ``replace`` is set."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def change_suffix(
    spark: SparkSession, output_dir: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files Spark just wrote to ``output_dir`` to use the suffix that downstream readers expect."""
    fs, hadoop_path = _resolve_path(spark, output_dir)
    for path in (status.getPath() for status in fs.listStatus(hadoop_path)):
        if (name := path.getName()).endswith(old_suffix):
            fs.rename(
                path,
                spark._jvm.org.apache.hadoop.fs.Path(
                    hadoop_path, name.removesuffix(old_suffix) + new_suffix
                ),
            )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir
            or _register_cleanup(spark, f"file:{tempfile.mkdtemp(prefix='coplay-')}")
        )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return _register_cleanup(spark, path)


def _register_cleanup(spark: SparkSession, temp_dir: str) -> str:
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
