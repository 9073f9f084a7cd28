"""An append-only Parquet table, bucketed and sorted by a key so that joins on that key do not shuffle it."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.jvm import qualify_path, read_text_file, write_text_file
from newsloom.operators.shaping import add_pushdown_barrier
from newsloom.session import get_shuffle_partitions


@dataclass(frozen=True)
class BucketedTable:
    """A table that stores its bucket count with its data, so any session can open it with or without a metastore.

    Spark reads bucket metadata only from the catalog, so the table is registered temporarily to plan a read or run a
    write.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ) -> "BucketedTable":
        """Open the table at ``path``, or create an empty one with ``buckets`` (default: one per shuffle partition)."""
        path = qualify_path(spark, path)
        bucket_count = read_text_file(spark, f"{path}/_buckets")
        if bucket_count is None:
            bucket_count = str(buckets or get_shuffle_partitions(spark))
            write_text_file(spark, f"{path}/_buckets", bucket_count)
        return cls(spark, path, schema, key, int(bucket_count))

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        with self._in_catalog() as name:
            return self.spark.table(name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing at most one sorted file per bucket."""
        with self._in_catalog() as name:
            # Without the barrier, Spark drops both the shuffle and the bucketed scan if the source is also bucketed.
            aligned = add_pushdown_barrier(df.select(self.spark.table(name).columns))
            aligned.repartition(self.buckets, self.key).write.insertInto(name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the table and yield its name. It is external, so dropping it keeps the data files."""
        name = f"bucketed_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")
