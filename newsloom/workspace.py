"""Utilities for managing intermediate tables and running independent steps concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from newsloom.jvm import resolve_hadoop_path
from newsloom.session import defaults

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 8

# Without this, a finished query's shuffle files remain until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}
# Scratch directories created within the innermost ``temporary_tables`` block.
_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a new path for intermediate data, deleted when the enclosing ``temporary_tables`` block (if any) exits."""
    path = new_shared_path(spark, name)
    _SCRATCH_DIRS.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables created within this block.

    DataFrames backed by those tables become invalid, so write or collect results inside the block.
    """
    scratch_dirs: list[str] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
        for path in scratch_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and it still supports column pruning. Set ``wide`` for rows
    of up to megabytes each, to write small row groups so that readers hold only a few rows at a time.
    """
    return _write_and_reload(
        df,
        new_scratch_dir(df.sparkSession, name),
        **(_SMALL_ROW_GROUP_OPTIONS if wide else {}),
    )


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate tables and shuffle files."""
    path = new_scratch_dir(spark, name)
    with temporary_tables(spark), defaults(spark, _SHUFFLE_CLEANUP_CONF):
        return _write_and_reload(build_df(), path)


def _write_and_reload(df: DataFrame, path: str, **options: int) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Wrap each step separately so it gets its own copy of the caller's job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
