"""Combine feeds and merge them with existing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import quoted
from newsloom.functions.text import is_blank, strip
from newsloom.operators.conform import conform_schema, require_nonblank, with_utc_times
from newsloom.operators.counting import complete_count_grid, value_counts_with_nulls
from newsloom.operators.dedup import (
    KEY_HASH,
    dedup_by_url,
    dedup_by_url_and_source,
    with_key_hash,
)
from newsloom.operators.ranking import with_running_total
from newsloom.operators.shaping import union_by_name
from newsloom.schema import INGEST_SEQ_COLUMN, CANONICAL_COLUMNS


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union ``feeds`` by column name, adding each feed's 1-based index as ``feed_no``."""
    return union_by_name(
        *[
            feed.select(F.lit(feed_no).alias("feed_no"), "*")
            for feed_no, feed in enumerate(feeds, 1)
        ]
    )


def concatenate_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate ``feeds`` so ``ingest_seq`` sorts by feed, then by the feed's original sequence, of any type."""
    seq_cols = [f"order_{feed_no}" for feed_no, _ in enumerate(feeds, 1)]
    combined = union_feeds(
        *[
            feed.withColumnRenamed(INGEST_SEQ_COLUMN, name)
            for feed, name in zip(feeds, seq_cols)
        ]
    )
    return combined.withColumn(INGEST_SEQ_COLUMN, F.struct("feed_no", *seq_cols)).drop(
        "feed_no", *seq_cols
    )


def union_evolving(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two tables with schema evolution, keeping the columns of both and sorting them by name."""
    combined = union_by_name(existing, incoming)
    return combined.select(*map(quoted, sorted(combined.columns)))


def combine_feeds(df: DataFrame) -> DataFrame:
    """Conform to the canonical schema, strip and require titles and URLs, and deduplicate by URL within each feed."""
    return dedup_by_url_and_source(
        require_nonblank(conform_schema(df, [INGEST_SEQ_COLUMN, *CANONICAL_COLUMNS]))
    )


def filter_new_urls(articles: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``articles``, already deduplicated by URL, whose URL is not in ``existing``. Null URLs compare equal.

    Nulls are handled outside the join, since a null-safe join could not reuse the shuffle that deduplicated the URLs.
    """
    null_url_exists = existing.filter(F.col("url").isNull()).select("url").exists()
    unmatched = with_key_hash(articles).join(
        with_key_hash(existing.select("url")), [KEY_HASH, "url"], "left_anti"
    )
    return unmatched.filter(F.col("url").isNotNull() | ~null_url_exists).drop(KEY_HASH)


def get_new_articles(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first ``incoming`` row for each URL not in ``existing``, with timestamps converted to UTC."""
    return with_utc_times(
        filter_new_urls(dedup_by_url(with_key_hash(incoming)), existing)
    )


def batch_contributions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the new and duplicate rows per batch when merging into ``existing`` in ascending ``batch_id`` order."""
    first_batches = (
        with_key_hash(incoming)
        .groupBy(KEY_HASH, "url")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    flags = union_by_name(
        incoming.select("batch_id", F.lit(1).alias("rows_in")),
        filter_new_urls(first_batches, existing).select(
            "batch_id", F.lit(1).alias("added")
        ),
    )
    batch_counts = flags.groupBy("batch_id").agg(
        F.count("rows_in").alias("rows_in"), F.count("added").alias("added")
    )
    return with_running_total(batch_counts, "added", "batch_id", "added_so_far").select(
        "batch_id",
        "rows_in",
        "added",
        (F.col("rows_in") - F.col("added")).alias("duplicates"),
        (existing.agg(F.count("*")).scalar() + F.col("added_so_far")).alias(
            "rows_after"
        ),
    )


def count_url_overlap(df: DataFrame) -> DataFrame:
    """For each pair of feeds, count the distinct stripped URLs in each feed and in their intersection.

    URLs are first aggregated to a count per set of feeds, so pairs are generated from a few rows instead of per URL.
    """
    valid_df = df.filter(~is_blank("url") & F.col("source_system").isNotNull())
    feeds_per_url = valid_df.groupBy(strip("url")).agg(
        F.sort_array(F.collect_set("source_system")).alias("feeds")
    )
    feed_sets = value_counts_with_nulls(feeds_per_url, "feeds")
    pairs = feed_sets.withColumn("source_a", F.explode("feeds")).withColumn(
        "source_b", F.explode("feeds")
    )
    overlap_matrix = complete_count_grid(
        pairs, source_a=F.collect_set("source_a"), source_b=F.collect_set("source_b")
    )
    a, b = F.col("source_a"), F.col("source_b")
    # A feed shares all its URLs with itself, so the diagonal holds each feed's URL count.
    url_count = F.max(F.when(a == b, F.col("n")))
    url_counts = {
        "urls_a": url_count.over(Window.partitionBy(a)),
        "urls_b": url_count.over(Window.partitionBy(b)),
    }
    return (
        overlap_matrix.withColumns({**url_counts, "urls_shared": F.col("n")})
        .filter(a < b)
        .drop("n")
    )
