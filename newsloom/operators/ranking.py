"""Top-k rows and running totals that avoid moving a whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.workspace import materialize

# Maximum k for which a single task should merge the top k rows of all other tasks.
MAX_MERGED_ROWS = 10_000


def newest_first(tiebreak_col: str) -> list[Column]:
    """Return the sort order for listings: ``published_at`` descending with nulls last, then ``tiebreak_col``."""
    return [F.desc_nulls_last("published_at"), F.asc(tiebreak_col)]


def top_rows(
    df: DataFrame, order: Sequence[Column | str], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, overall or per ``keys``, with a 1-based ``position`` column.

    In both cases, Spark limits each task to ``k`` rows per group before the shuffle.
    """
    candidates = df if keys else df.orderBy(*order).limit(k)
    ranked = candidates.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("bigint")
    )


def with_running_total(
    df: DataFrame, value_col: str, order: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` as ``output_col``, ordered by the unique column ``order``.

    Rows are range-partitioned by ``order``. Each partition's running sum is offset by the totals of earlier partitions.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partition assignments.
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    offsets = totals.select("_range", preceding_total.alias("_offset"))
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(order))
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + local_sum).alias(output_col)
    )
