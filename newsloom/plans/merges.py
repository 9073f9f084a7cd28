"""Deduplicate raw feed articles and merge them into the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import dedup
from newsloom.operators.cleaning import clean_archived
from newsloom.operators.conform import with_utc_times
from newsloom.operators.counting import value_counts_with_nulls
from newsloom.operators.merging import (
    batch_contributions,
    combine_feeds,
    count_url_overlap,
)
from newsloom.operators.ranking import newest_first
from newsloom.operators.shaping import union_by_name
from newsloom.schema import INGEST_SEQ_COLUMN
from newsloom.sources.archive import Archive, open_archive
from newsloom.sources.dated import (
    filter_by_date_range,
    summarize_months,
    write_by_month,
)
from newsloom.sources.ordered import write_ordered
from newsloom.sources.tables import read_table, write_table
from newsloom.sources.text_files import write_csv
from newsloom.workspace import new_shared_path

# Ingestion metadata columns, which record where and when a row was fetched.
NON_CONTENT_COLUMNS = ("url", "fetched_at", "batch_id")


def merge_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge raw articles into the archive by URL, so that reruns and replays are idempotent."""
    out_dir = out_dir or new_shared_path(spark, "merge")
    incoming = read_table(spark, data_dir, "raw_articles")
    archive = open_archive(spark, data_dir, f"{out_dir}/archive")
    archive.merge(incoming)
    return archive.read()


def merge_without_url(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge raw articles into the archive using their content as the merge key, as for a feed without URLs.

    Also write the number of duplicates removed and the row count per feed.
    """
    out_dir = out_dir or new_shared_path(spark, "merge")
    incoming = read_table(spark, data_dir, "raw_articles").drop(*NON_CONTENT_COLUMNS)
    archive = Archive(spark, f"{out_dir}/archive")
    existing = (
        archive.read()
        if archive.exists()
        else read_table(spark, data_dir, "stored_articles")
    )
    n_input_rows = existing.count() + incoming.count()
    open_archive(spark, data_dir, archive.path, without=NON_CONTENT_COLUMNS).merge(
        incoming
    )
    merged = archive.read()
    write_csv(
        merged.agg((n_input_rows - F.count("*")).alias("duplicates_removed")),
        f"{out_dir}/duplicates_removed",
    )
    write_csv(
        value_counts_with_nulls(merged, "source_system"), f"{out_dir}/rows_by_source"
    )
    return merged


def publish_dated_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = date(2026, 3, 1),
    end: date = date(2026, 4, 23),
) -> DataFrame:
    """Write the merged and cleaned archives partitioned by publication month, and return a summary per month.

    Also export each table's articles from ``start`` to ``end``, newest first, pruning partitions for other months.
    """
    out_dir = out_dir or new_shared_path(spark, "dated")
    write_by_month(
        clean_archived(merge_incremental(spark, data_dir, out_dir)),
        f"{out_dir}/cleaned",
    )
    archive = Archive(spark, f"{out_dir}/archive").scan()
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    summaries = []
    for name, df in (("archive", archive), ("cleaned", cleaned)):
        write_table(
            filter_by_date_range(df, start, end).orderBy(newest_first("url")),
            f"{out_dir}/{name}_request",
        )
        summaries.append(
            summarize_months(df, start, end).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    return union_by_name(*summaries)


def compact_archive(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compact the archive from a previous run's output directory into ``out_dir``, which later merges should use."""
    return (
        Archive(spark, f"{data_dir}/archive").compact_into(f"{out_dir}/archive").read()
    )


def merge_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, new URLs, duplicates and the resulting archive size for each ingestion batch."""
    stored = read_table(spark, data_dir, "stored_articles")
    return batch_contributions(stored, read_table(spark, data_dir, "raw_articles"))


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by URL across all feeds, keeping the first ingested row."""
    return dedup.dedup_by_url(read_table(spark, data_dir, "raw_articles"))


def dedup_by_url_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw articles to the canonical schema and keep one row with a title per URL and feed."""
    return combine_feeds(read_table(spark, data_dir, "raw_articles"))


def dedup_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by content, ignoring URL and batch ID and keeping the first row."""
    return dedup.dedup_rows(
        read_table(spark, data_dir, "raw_articles").drop("url", "batch_id")
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs shared by each pair of feeds, which is the overlap that cross-feed deduplication removes."""
    return count_url_overlap(read_table(spark, data_dir, "raw_articles"))


def sort_newest_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw articles sorted by publication time, newest first, and assign row numbers."""
    out_dir = out_dir or new_shared_path(spark, "sorted")
    articles = read_table(spark, data_dir, "raw_articles").select(
        INGEST_SEQ_COLUMN, "published_at", "title", "url"
    )
    return write_ordered(
        with_utc_times(articles),
        newest_first(INGEST_SEQ_COLUMN),
        f"{out_dir}/newest_first",
    )
