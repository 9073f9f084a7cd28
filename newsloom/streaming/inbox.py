"""Read a directory of incoming files as a stream and process the available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.jvm import has_data
from newsloom.session import (
    ROCKSDB_STATE_STORE_CONF,
    get_batched_listing_conf,
    defaults,
)
from newsloom.sources.file_tree import FILE_LISTING_SCHEMA, list_files_recursive
from newsloom.workspace import temporary_tables

# By default a file stream ignores files a week older than its newest. Raise maxFileAge so late files are still read.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession,
    inbox: str,
    schema: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox`` and its subdirectories, regardless of file age.

    ``max_bytes_per_trigger`` may split files delivered together across micro-batches. Leave it unset for jobs that
    deduplicate by keeping the first row, unless files arrive in row order.
    """
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(inbox)


def register_new_files(spark: SparkSession, root: str, log_path: str) -> None:
    """Append unregistered files under ``root`` to the table at ``log_path``, regardless of directory names.

    Each file is registered once, in its current state, so writers should use its final name only once it is complete.
    """
    with temporary_tables(spark):
        registered_files = spark.read.schema(FILE_LISTING_SCHEMA).parquet(
            *([log_path] if has_data(spark, log_path) else [])
        )
        list_files_recursive(spark, root).join(
            registered_files, "file_path", "left_anti"
        ).write.mode("append").parquet(log_path)


def read_file_listing_stream(
    spark: SparkSession, root: str, log_path: str
) -> DataFrame:
    """Register the files currently under ``root`` and stream the file listing from ``log_path``.

    While the stream runs, call ``register_new_files`` to add files that have landed since the last call.
    """
    register_new_files(spark, root, log_path)
    return read_table_stream(spark, log_path, FILE_LISTING_SCHEMA)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start ``writer`` from its checkpoint, process all available data and stop."""
    # A stream's shuffle partition count is fixed on its first run, and Spark never adapts it.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaults(
        spark, ROCKSDB_STATE_STORE_CONF | get_batched_listing_conf(spark) | shuffle_conf
    ):
        writer.trigger(availableNow=True).start().awaitTermination()
