"""Deduplicate rows, keeping the first occurrence.

These use aggregations instead of ranking windows to tolerate skew. Partial aggregation reduces each key to one row per
task before the shuffle, so a URL that makes up a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.schema import INGEST_SEQ_COLUMN

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Add a hash of ``keys`` for use as the leading grouping and join key, unless it already exists.

    Spark's fast prefix sort compares only a key's first eight bytes, which are the same in nearly all URLs. Adding the
    hash before deduplicating lets a subsequent join reuse the shuffle.
    """
    return df if KEY_HASH in df.columns else df.withColumn(KEY_HASH, F.xxhash64(*keys))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = INGEST_SEQ_COLUMN,
    count_col: str | None = None,
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value for each key. Null keys compare equal.

    If ``count_col`` is given, add a column of that name with the number of input rows per key.
    """
    group_cols = [KEY_HASH, *keys]
    first_row = F.min_by(
        F.struct(*[f"`{name}`" for name in df.columns if name not in group_cols]),
        order_by,
    )
    deduped = (
        with_key_hash(df, keys)
        .groupBy(group_cols)
        .agg(first_row.alias("_first"), F.count("*").alias("_copies"))
    )
    columns = [
        name if name in group_cols else F.col("_first")[name].alias(name)
        for name in df.columns
    ]
    return deduped.select(
        *columns, *([F.col("_copies").alias(count_col)] if count_col else [])
    )


def dedup_by_url(df: DataFrame, order_by: str = INGEST_SEQ_COLUMN) -> DataFrame:
    """Keep the first row per exact URL. URLs that differ in case, whitespace or scheme are distinct."""
    return first_per_key(df, ["url"], order_by)


def dedup_by_url_and_source(
    df: DataFrame, order_by: str = INGEST_SEQ_COLUMN
) -> DataFrame:
    """Keep the first row per URL within each feed."""
    return first_per_key(df, ["url", "source_system"], order_by)


def dedup_rows(df: DataFrame, order_by: str = INGEST_SEQ_COLUMN) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row. Intended for feeds without URLs."""
    keys = [name for name in df.columns if name != order_by]
    return df.groupBy(*keys).agg(F.min(order_by).alias(order_by)).select(df.columns)
