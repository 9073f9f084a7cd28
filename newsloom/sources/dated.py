"""Article tables partitioned by publication month, so date range queries benefit from partition pruning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import day_of, within_days
from newsloom.jvm import has_data
from newsloom.operators.conform import utc_time

MONTH_COLUMN = "_month"
UNDATED_PARTITION = "undated"


def write_by_month(articles: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write ``articles`` partitioned by UTC month, newest first in each file, and return whether the table has data.

    Large partitions are split across multiple tasks.
    """
    month = F.coalesce(
        F.substring_index(day_of(utc_time(articles)).cast("string"), "-", 2),
        F.lit(UNDATED_PARTITION),
    )
    by_month = articles.withColumn(MONTH_COLUMN, month).hint("rebalance", MONTH_COLUMN)
    by_month.sortWithinPartitions(
        MONTH_COLUMN, utc_time(articles).desc()
    ).write.partitionBy(MONTH_COLUMN).parquet(path, mode)
    has_rows = has_data(articles.sparkSession, path)
    if not has_rows:
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        empty_df = (
            articles.sparkSession.range(0).select().to(articles.schema.toNullable())
        )
        empty_df.write.parquet(f"{path}/{MONTH_COLUMN}={UNDATED_PARTITION}")
    return has_rows


def filter_by_date_range(
    table: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter a month-partitioned table to the dates ``start`` to ``end``, inclusive. ``None`` means unbounded."""
    if start is not None:
        table = table.filter(
            F.col(MONTH_COLUMN).between(start.isoformat()[:7], date.max.isoformat()[:7])
        )
    if end is not None:
        table = table.filter(F.col(MONTH_COLUMN) <= end.isoformat()[:7])
    return table.filter(within_days(utc_time(table), start, end)).drop(MONTH_COLUMN)


def summarize_months(
    table: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return each month partition's article count, min and max publication time, and count within the date range."""
    return table.groupBy(F.col(MONTH_COLUMN).alias("month")).agg(
        F.count("*").alias("n_articles"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.count_if(within_days("published_at", start, end)).alias("n_in_range"),
    )
