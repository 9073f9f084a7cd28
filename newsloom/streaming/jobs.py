"""Streaming jobs for scheduled runs. Each processes the available input, stops and returns its output table.

The table and checkpoint are stored in ``out_dir``, so each run resumes from the previous one. ``inbox`` defaults
to ``inbox/<table>`` under the data directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom import schema
from newsloom.jvm import has_data
from newsloom.plans.models import run_text_experiment
from newsloom.sources.archive import Archive, open_archive
from newsloom.sources.tables import read_lexicons
from newsloom.streaming import archiving, counters, scoring
from newsloom.streaming.inbox import (
    run_available_now,
    read_table_stream,
    read_file_listing_stream,
)


def _update_table(
    spark: SparkSession,
    out_dir: str,
    name: str,
    build_writer: Callable[[str, str], DataStreamWriter],
    read_output: Callable[[SparkSession, str], DataFrame] = counters.read_totals,
) -> DataFrame:
    """Process available input and return the table ``name``, which has no rows or columns until data arrives."""
    path = f"{out_dir}/{name}"
    run_available_now(spark, build_writer(path, f"{out_dir}/checkpoints/{name}"))
    return (
        read_output(spark, path) if has_data(spark, path) else spark.range(0).select()
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return Archive(spark, path).read()


def update_articles(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Merge incoming feed rows into an article table, deduplicating by URL across all runs."""
    rows = read_table_stream(
        spark, inbox or f"{data_dir}/inbox/raw_articles", schema.RAW_ARTICLES_SCHEMA
    )
    return _update_table(
        spark,
        out_dir,
        "arrived_articles",
        partial(archiving.merge_articles, rows),
        _read_archive,
    )


def update_newsapi_articles(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Ingest articles from incoming NewsAPI polls, with fallback and deduplication by URL."""
    responses = read_table_stream(
        spark,
        inbox or f"{data_dir}/inbox/newsapi_responses",
        schema.NEWSAPI_RESPONSES_SCHEMA,
    )
    build_writer = partial(
        archiving.ingest_newsapi, responses, read_lexicons(spark, data_dir).feed_country
    )
    return _update_table(spark, out_dir, "polled_articles", build_writer, _read_archive)


def update_archive_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    inbox: str | None = None,
    by_path: bool = False,
) -> DataFrame:
    """Merge the listed export files into the archive as they land, by default in ``<data_dir>/landing``.

    Files are ordered by modification time, or by path alone if ``by_path`` is set.
    """
    open_archive(spark, data_dir, f"{out_dir}/archive")
    root = inbox or f"{data_dir}/landing"
    files = read_file_listing_stream(spark, root, f"{out_dir}/landed_files")
    file_order = ["file_path"] if by_path else ["landed_at", "file_path"]
    build_writer = partial(
        archiving.merge_feed_files, files, root, file_order=file_order
    )
    return _update_table(spark, out_dir, "archive", build_writer, _read_archive)


def update_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Count incoming feed rows and distinct articles per feed and publication day."""
    rows = read_table_stream(
        spark, inbox or f"{data_dir}/inbox/raw_articles", schema.RAW_ARTICLES_SCHEMA
    )
    return _update_table(
        spark, out_dir, "daily_volume", partial(counters.daily_volume, rows)
    )


def update_quality_counters(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Count data quality issues in incoming feed rows per ingestion batch, without rejecting any rows."""
    rows = read_table_stream(
        spark, inbox or f"{data_dir}/inbox/raw_articles", schema.RAW_ARTICLES_SCHEMA
    )
    return _update_table(
        spark, out_dir, "quality_counters", partial(counters.quality_counters, rows)
    )


def update_tagged_counts(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Tag incoming articles by keyword and update the totals per category and country."""
    articles = read_table_stream(
        spark,
        inbox or f"{data_dir}/inbox/stored_articles",
        schema.STORED_ARTICLES_SCHEMA,
    )
    build_writer = partial(
        counters.tagged_counts, articles, read_lexicons(spark, data_dir)
    )
    return _update_table(spark, out_dir, "tagged_counts", build_writer)


def update_text_scores(
    spark: SparkSession, data_dir: str, out_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Predict the category of incoming texts. The first run trains the model, and later runs load it."""
    model = scoring.load_or_train(
        spark,
        f"{out_dir}/text_category/model",
        lambda: run_text_experiment(spark, data_dir, "category").model,
    )
    texts = read_table_stream(
        spark, inbox or f"{data_dir}/inbox/new_texts", schema.NEW_TEXTS_SCHEMA
    )
    build_writer = partial(
        scoring.score_texts, texts, model, read_lexicons(spark, data_dir).category
    )
    return _update_table(
        spark,
        out_dir,
        "text_scores",
        build_writer,
        lambda session, path: session.read.parquet(path),
    )
