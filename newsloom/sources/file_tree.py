"""List a directory tree as a DataFrame, and write a DataFrame as a directory tree.

Spark's file sources skip empty files and anything under a name starting with ``_`` or ``.``, and they hold the
listing on the driver. This module lists files on the executors and stores the listing as a table.
"""

import os
import posixpath
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsloom.jvm import qualify_path
from newsloom.operators.shaping import create_single_row_df, union_by_name
from newsloom.workspace import materialize

FILE_LISTING_SCHEMA = (
    "file_path string, file_name string, n_bytes bigint, landed_at timestamp_ntz"
)
# Maximum number of subdirectories a task traverses itself. The rest are redistributed in the next pass.
FOLDERS_AHEAD = 2000

_FOLDERS_PER_TASK = 10_000
_Batches = Iterator[pa.RecordBatch]


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` as a materialized table with ``FILE_LISTING_SCHEMA``.

    ``landed_at`` is the file's modification time in UTC. The tree is traversed once, breadth-first. Directories still
    pending after one pass are repartitioned across the tasks of the next.
    """
    list_folders = partial(_list_folders, qualify_path(spark, root), FOLDERS_AHEAD)
    folders = create_single_row_df(spark, {"file_path": ""}, "file_path string")
    listings = []
    while folders is not None:
        pending = Observation()
        entries = folders.mapInArrow(list_folders, FILE_LISTING_SCHEMA).observe(
            pending, F.count_if(F.isnull("n_bytes")).alias("n")
        )
        listings.append(materialize(entries, "listing"))
        num_partitions = max(
            spark.sparkContext.defaultParallelism, pending.get["n"] // _FOLDERS_PER_TASK
        )
        folders = (
            listings[-1]
            .filter(F.isnull("n_bytes"))
            .repartition(num_partitions, "file_path")
            if pending.get["n"]
            else None
        )
    return union_by_name(*listings).dropna(subset="n_bytes")


def write_file_tree(files: DataFrame, root: str) -> None:
    """Write each ``(file_path, content)`` row as a UTF-8 file under ``root``, on the executors.

    On a mounted file system, ``landed_at`` sets the file's modification time if present. Task retries are idempotent:
    they write the same bytes to the same paths.
    """
    root = qualify_path(files.sparkSession, root)
    file_system, base = resolve_arrow_path(root)
    file_system.create_dir(base)
    landed_at = (
        F.col("landed_at") if "landed_at" in files.columns else F.lit(None)
    ).cast("timestamp_ntz")
    rows = files.select(
        "file_path", F.col("content").cast("binary"), landed_at.alias("landed_at")
    )
    rows.mapInArrow(partial(_write_files, root), "file_path string").write.format(
        "noop"
    ).mode("append").save()


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    host, _, path = rest.lstrip("/").partition("/")
    file_system, base = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return file_system, posixpath.join(base, path).rstrip("/")


def _list_folders(root: str, ahead: int, batches: _Batches) -> _Batches:
    """List files in the input directories and up to ``ahead`` subdirectories.

    Unvisited directories are emitted with a null ``n_bytes``.
    """
    file_system, base = resolve_arrow_path(root)
    fields = {
        "file_path": pa.string(),
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "landed_at": pa.timestamp("us"),
    }
    for batch in batches:
        queue = deque(
            posixpath.join(base, path) for path in batch["file_path"].to_pylist()
        )
        entries = []
        while queue:
            for info in file_system.get_file_info(
                arrow_fs.FileSelector(queue.popleft().rstrip("/"))
            ):
                is_folder = info.type == arrow_fs.FileType.Directory
                if is_folder and ahead:
                    queue.append(info.path)
                    ahead -= 1
                elif is_folder or info.is_file:
                    size, landed_at = (
                        (None, None)
                        if is_folder
                        else (info.size, (info.mtime_ns or 0) // 1000)
                    )
                    entries.append(
                        dict(
                            zip(
                                fields,
                                (
                                    info.path[len(base) + 1 :],
                                    info.base_name,
                                    size,
                                    landed_at,
                                ),
                            )
                        )
                    )
            if not queue or len(entries) >= _FOLDERS_PER_TASK:
                yield pa.RecordBatch.from_pylist(entries, pa.schema(fields))
                entries = []


def _write_files(root: str, batches: _Batches) -> _Batches:
    file_system, base = resolve_arrow_path(root)
    for batch in batches:
        mtimes_us = batch["landed_at"].cast(pa.int64()).to_pylist()
        for path, content, mtime_us in zip(
            batch["file_path"].to_pylist(), batch["content"], mtimes_us
        ):
            target = posixpath.normpath(posixpath.join(base, path))
            if not target.startswith(f"{base}/"):
                raise ValueError(f"The path {path!r} leads out of the tree")
            file_system.create_dir(posixpath.dirname(target))
            with file_system.open_output_stream(target, compression=None) as sink:
                sink.write(content.as_buffer())
            if mtime_us is not None and isinstance(
                file_system, arrow_fs.LocalFileSystem
            ):
                os.utime(target, ns=(mtime_us * 1000, mtime_us * 1000))
        yield batch.select(["file_path"])
