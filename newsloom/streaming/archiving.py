"""Streaming writers that append articles with new URLs to an archive.

The archive is their only state. Writes are idempotent: replayed micro-batches and duplicate deliveries are deduplicated
by URL. The archive's index adds partitions as it grows according to ``layout``, which may change between runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.keywords import Lexicon
from newsloom.sources.archive import Archive
from newsloom.sources.key_index import IndexLayout
from newsloom.sources.landing import FILE_ORDER, listed_records
from newsloom.sources.responses import parse_newsapi
from newsloom.workspace import temporary_tables


def _build_archive_writer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    layout: IndexLayout,
    merge_batch: Callable[[Archive, DataFrame], None],
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(
        lambda batch_df, _: merge_batch(
            Archive(batch_df.sparkSession, path, layout), batch_df
        )
    )


def merge_articles(
    rows: DataFrame, path: str, checkpoint: str, layout: IndexLayout = IndexLayout()
) -> DataStreamWriter:
    """Archive incoming feed ``rows``, keeping the first row per URL and normalizing timestamps to UTC."""
    return _build_archive_writer(rows, path, checkpoint, layout, Archive.merge)


def ingest_newsapi(
    responses: DataFrame,
    countries: Lexicon,
    path: str,
    checkpoint: str,
    layout: IndexLayout = IndexLayout(),
) -> DataStreamWriter:
    """Archive articles from NewsAPI responses. All responses from one poll must arrive in the same micro-batch."""

    def merge_batch(archive: Archive, batch_df: DataFrame) -> None:
        archive.merge(parse_newsapi(batch_df, countries), keep_order=False)

    return _build_archive_writer(responses, path, checkpoint, layout, merge_batch)


def merge_feed_files(
    files: DataFrame,
    root: str,
    path: str,
    checkpoint: str,
    file_order: Sequence[str] = ("landed_at", "file_path"),
    layout: IndexLayout = IndexLayout(),
) -> DataStreamWriter:
    """Archive records from the listed exports in the stream of ``files`` under ``root``, skipping invalid files."""

    def merge_batch(archive: Archive, batch_df: DataFrame) -> None:
        with temporary_tables(archive.spark):
            records = listed_records(batch_df, root, F.struct(*file_order, "record_no"))
            archive.merge(records, keep_order=False, order=FILE_ORDER)

    return _build_archive_writer(files, path, checkpoint, layout, merge_batch)
