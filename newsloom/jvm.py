"""Helpers that call the session's JVM for operations PySpark has no Python API for."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as file scans report it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def has_data(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file or a non-empty directory, ignoring marker files and uncommitted writes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            return True
    return False


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return ``None`` if ``path`` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file to ``path``, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the total file size of a plain table scan without reading any data."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
