"""Streaming aggregations that maintain tables of running totals.

Totals are held in Spark's state store. Each micro-batch appends the updated totals with its batch ID, and
``read_totals`` selects the latest entry per key. The table is append-only, so it stays readable if a stream stops
mid-write, and replaying a micro-batch does not change the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.keywords import TaggingLexicons
from newsloom.functions.text import is_blank, strip_or_default
from newsloom.functions.times import day_of
from newsloom.operators.conform import drop_invalid_dates, require_nonblank, utc_time
from newsloom.operators.shaping import union_by_name
from newsloom.operators.tagging import enrich_articles
from newsloom.schema import INGEST_SEQ_COLUMN, UNKNOWN

# Rows with the same URL are spread across at most this many tasks.
URL_SALT_BUCKETS = 64


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest totals for each key published to ``path``."""
    return _read_latest_entries(spark, path).select("key.*", "totals.*")


def compact_totals(spark: SparkSession, path: str, new_path: str) -> None:
    """Write only the latest totals to ``new_path``, where the stopped stream can resume from its checkpoint."""
    _read_latest_entries(spark, path).write.parquet(new_path)


def _read_latest_entries(spark: SparkSession, path: str) -> DataFrame:
    latest_aggs = [
        F.max_by("totals", "batch").alias("totals"),
        F.max("batch").alias("batch"),
    ]
    return spark.read.parquet(path).groupBy("key").agg(*latest_aggs)


def publish_totals(
    totals: DataFrame, keys: Sequence[str], path: str, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that appends updates of a streaming aggregate, grouped by ``keys``, to ``path``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = F.struct(*batch_df.drop(*keys).columns).alias("totals")
        entries = batch_df.select(
            F.struct(*keys).alias("key"),
            metrics,
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        entries.write.mode("append").parquet(path)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
    )


def _count_rows_and_urls(
    rows: DataFrame, keys: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Count rows (``n_rows``), exact distinct URLs (``n_urls``) and rows flagged by each check, grouped by ``keys``.

    Streaming does not support distinct counts, so the first occurrence of each URL is flagged and the flags counted.
    Streaming deduplication has no map-side combine, so a salted pass runs first to reduce skew from hot URLs.
    """
    salted = rows.select(
        *keys,
        "url",
        F.pmod(F.xxhash64(INGEST_SEQ_COLUMN), URL_SALT_BUCKETS).alias("salt")
    ).dropDuplicates()
    distinct_urls = (
        salted.drop("salt").dropDuplicates().select(*keys, F.lit(True).alias("n_urls"))
    )
    flags = rows.select(
        *keys,
        F.lit(True).alias("n_rows"),
        *[check.alias(name) for name, check in checks.items()]
    )
    counts = [F.count_if(name).alias(name) for name in ("n_rows", "n_urls", *checks)]
    return union_by_name(flags, distinct_urls).groupBy(*keys).agg(*counts)


def daily_volume(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Count rows and distinct articles per feed and publication day, including late-arriving rows."""
    valid_df = drop_invalid_dates(require_nonblank(rows, ["url"]))
    keyed_df = valid_df.withColumns(
        {
            "source_system": strip_or_default("source_system", UNKNOWN),
            "date": day_of("published_at"),
        }
    )
    keys = ["source_system", "date"]
    totals = _count_rows_and_urls(keyed_df, keys, {})
    return publish_totals(
        totals.withColumnRenamed("n_urls", "n_articles"), keys, path, checkpoint
    )


def quality_counters(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Count total rows, null URLs, duplicate URLs, empty titles and invalid dates per ingestion batch."""
    checks = {
        "null_urls": F.col("url").isNull(),
        "empty_titles": is_blank("title"),
        "invalid_dates": utc_time(rows).isNull(),
    }
    duplicate_count = F.col("n_rows") - F.col("n_urls")
    totals = _count_rows_and_urls(rows, ["batch_id"], checks).withColumn(
        "duplicate_urls", duplicate_count
    )
    columns = [
        "batch_id",
        "n_rows",
        "null_urls",
        "duplicate_urls",
        "empty_titles",
        "invalid_dates",
    ]
    return publish_totals(totals.select(columns), ["batch_id"], path, checkpoint)


def tagged_counts(
    articles: DataFrame, rules: TaggingLexicons, path: str, checkpoint: str
) -> DataStreamWriter:
    """Track the count and latest publication time of dated articles per keyword category and effective country."""
    keys = ["category", "country_for_ml"]
    metrics = [F.count("*").alias("n"), F.max("published_at").alias("last_published")]
    return publish_totals(
        enrich_articles(articles, rules).groupBy(keys).agg(*metrics),
        keys,
        path,
        checkpoint,
    )
