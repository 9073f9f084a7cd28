"""Helpers to key, filter, rank and range-sort rows without sending a whole table or a hot key to a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal, quoted
from newsloom.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SHARD = 32
_MAX_SEQUENCE_LENGTH = 1 << 16


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with duplicate or null ids."""
    return F.xxhash64("doc_id", "text").alias("text_key")


def group_key(col_name: str) -> Column:
    """Encode a column as a non-null string key that sorts like its string values, nulls first."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(quoted(col_name)).cast("string")), F.lit("-")
    )


def repeat_rows(df: DataFrame, index_col: str, n_copies: Column) -> DataFrame:
    """Replicate each row ``n_copies`` times with a zero-based ``index_col``, exploding in chunks to bound array size."""
    chunk_col = unused_column_name(df, "run")
    chunks = df.filter(n_copies > 0).withColumn(
        chunk_col,
        F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_MAX_SEQUENCE_LENGTH))),
    )
    last_index = F.least(F.col(chunk_col) + _MAX_SEQUENCE_LENGTH, n_copies) - 1
    return chunks.withColumn(
        index_col, F.explode(F.sequence(chunk_col, last_index))
    ).drop(chunk_col)


def keep_selected_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``selected`` on ``doc_id`` and ``text_key``, deduplicated on those keys."""
    id_col, key_col, row_number_col = (
        unused_column_name(docs, name) for name in ("number", "key", "repeat")
    )
    non_null_id = F.coalesce("doc_id", F.lit(0))
    selected_keys = selected.select(
        non_null_id.alias(id_col), F.col("text_key").alias(key_col)
    )
    matched = docs.withColumns({id_col: non_null_id, key_col: text_key()}).join(
        selected_keys, [id_col, key_col], "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_col, key_col).orderBy(key_col)
    )
    return (
        matched.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(id_col, key_col, row_number_col)
    )


def with_shuffled_rank(
    df: DataFrame, rank_col: str, group_col: str, id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add a zero-based ``rank_col`` within each group, ordered by a seeded hash of ``id_cols``.

    ``group_col`` must not contain nulls. Each group is split into hash buckets, which are ranked independently and
    offset by the sizes of the preceding buckets. This spreads a hot key across all tasks, and the ranks do not depend
    on the number of partitions.
    """
    bucket_col = unused_column_name(df, "slice")
    offset_col = unused_column_name(df, "rows_before")
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    n_buckets = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn(
        bucket_col, F.shiftright(F.shiftright(row_hash, 32) * n_buckets, 32)
    )
    sizes = bucketed.groupBy(group_col, bucket_col).agg(F.count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - F.col(offset_col),
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(row_hash, *id_cols)
    )
    return (
        bucketed.join(offsets, [group_col, bucket_col])
        .withColumn(rank_col, F.col(offset_col) + local_rank - 1)
        .drop(bucket_col, offset_col)
    )


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array of length ``size``, using binary search."""
    strides = nested_literal(
        [1 << bit for bit in reversed(range(size.bit_length()))], "array<int>"
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an integer key. ``ends`` holds the inclusive upper bounds, each a key present in the data."""

    ends: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, n_shards: int | None = None
    ) -> "KeyRanges":
        """Compute at most ``n_shards`` ranges with roughly equal row counts, by default one per shuffle partition.

        Boundaries come from a hash sample of a few dozen keys per range. Unlike Spark's range partitioning, this reads
        only the key column and gives the same ranges regardless of the data's physical layout.
        """
        n_shards = n_shards or get_shuffle_partitions(df.sparkSession)
        keys = df.select(key_col).dropna()
        is_sampled = (
            F.pmod(F.xxhash64(key_col), F.lit(max(keys.count(), 1)))
            < n_shards * _SAMPLES_PER_SHARD
        )
        sample = sorted(keys.filter(is_sampled).distinct().toArrow()[0].to_pylist())
        return cls(
            tuple(
                sorted(
                    {
                        sample[len(sample) * shard // n_shards]
                        for shard in range(1, n_shards)
                        if sample
                    }
                )
            )
        )

    def __len__(self) -> int:
        return len(self.ends) + 1

    def shard(self, key_col: str) -> Column:
        """Return the index of the range containing ``key_col``, using binary search. Null keys map to 0."""
        return count_below(
            nested_literal(self.ends, "array<bigint>"), len(self.ends), F.col(key_col)
        )

    def sort(self, df: DataFrame, key_col: str, *tiebreaker_cols: str) -> DataFrame:
        """Add a ``shard`` column, give each shard its own partition and sort it in ascending order, nulls first."""
        sharded = df.withColumn("shard", self.shard(key_col))
        return sharded.repartitionById(len(self), "shard").sortWithinPartitions(
            key_col, *tiebreaker_cols
        )
