"""Manifest-based commit protocol for files written directly by executors.

Each file is renamed to its final name only when complete, and the manifest is committed only after all files are.
Readers use the manifest, so they never see partial output. Task retries are idempotent: they write the same bytes
under the same names.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsloom.jvm import qualify_path, read_text_file, write_text_file
from newsloom.session import get_shuffle_partitions
from newsloom.sources.file_tree import resolve_arrow_path


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, raising if already committed. Failed job output is allowed."""
    if read_text_file(spark, f"{folder}/_committed") is not None:
        raise FileExistsError(f"{folder} already holds a committed set of files")
    return qualify_path(spark, folder)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is renamed to ``name`` if the ``with`` block succeeds."""
    file_system, base_path = resolve_arrow_path(folder)
    file_system.create_dir(base_path)
    temp_path = posixpath.join(base_path, f"_{name}.{uuid.uuid4().hex}.tmp")
    sink = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with sink:
            yield sink
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, posixpath.join(base_path, name))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in the fully qualified ``folder`` for random-access reads."""
    file_system, base_path = resolve_arrow_path(folder)
    return file_system.open_input_file(posixpath.join(base_path, name))


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write ``manifest`` (one row per ``file``), commit it to ``folder`` and return the stored copy."""
    name = f"_manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{folder}/{name}")
    write_text_file(manifest.sparkSession, f"{folder}/_committed", name)
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed manifest of ``folder``, raising ``FileNotFoundError`` if there is none."""
    name = read_text_file(spark, f"{folder}/_committed")
    if name is None:
        raise FileNotFoundError(f"{folder} holds no committed set of files")
    return spark.read.parquet(f"{folder}/{name}")


def read_repartitioned_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, range-partitioned by ``file`` to distribute file reads evenly across tasks."""
    return read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
