"""Query plan helpers for avoiding recomputation, handling skew, and collecting or broadcasting within size limits."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal, quoted
from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROW_BYTES = 1 << 10


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a one-row DataFrame with missing fields null. Unlike ``createDataFrame``, this starts no Python worker."""
    return (
        spark.range(1, numPartitions=1)
        .select(nested_literal(dict(values), schema).alias("row"))
        .select("row.*")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through their expensive expressions.

    Catalyst would otherwise inline each expression into every filter that references it. A generator prevents this.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def add_pushdown_barrier(agg_df: DataFrame) -> DataFrame:
    """Block predicate pushdown and column pruning into an aggregate shared by several branches of one query.

    The branches then have identical shuffle exchanges, so Spark reuses the exchange and runs the shuffle and its
    underlying scan only once.
    """
    return agg_df.select(F.inline(F.array(F.struct(*agg_df.columns))))


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join key, allowing skew join optimization for hot keys.

    Spark splits a skewed partition only if both sides are shuffled for the join. Hiding the partitioning of ``agg_df``
    forces this, at the cost of one extra shuffle of the aggregate.
    """
    return df.join(add_pushdown_barrier(agg_df), on, how)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return rows


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the broadcast row or byte limits.

    Any row over ``MAX_BROADCAST_ROW_BYTES`` fails the check and is fetched as nulls to keep driver memory bounded.
    """
    columns = [quoted(name) for name in df.columns]
    within_size_limit = (
        F.octet_length(F.to_json(F.struct(*columns))) <= MAX_BROADCAST_ROW_BYTES
    )
    flagged = with_columns_no_pushdown(df.limit(max_rows + 1), _fits=within_size_limit)
    table = flagged.withColumns(
        {name: F.when(F.col("_fits"), F.col(quoted(name))) for name in df.columns}
    ).toArrow()
    is_small = (
        len(table) <= max_rows
        and table.nbytes <= MAX_BROADCAST_BYTES
        and table["_fits"].to_numpy().all()
    )
    return table.drop_columns("_fits") if is_small else None


def try_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly evaluate ``df`` and return it with a broadcast hint, or ``None`` if it exceeds the row or byte limits."""
    table = collect_if_small(df, max_rows)
    return (
        None
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def materialize_aggregate(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse across queries: in memory if it is small, otherwise in storage."""
    table = collect_if_small(agg_df)
    if table is None:
        return materialize(agg_df, "totals")
    return agg_df.sparkSession.createDataFrame(table, agg_df.schema)


def broadcast_or_salted_join(
    df: DataFrame, side: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Inner join on a low-cardinality ``key`` where every value is a hot key.

    Broadcast ``side`` if it is small enough. Otherwise, salt ``df`` by hashing its unique column ``id_col`` and
    replicate ``side`` for each salt value.
    """
    broadcast_df = try_broadcast(side)
    if broadcast_df is not None:
        return df.join(broadcast_df, key)
    n_salts = get_shuffle_partitions(df.sparkSession)
    replicated = side.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), n_salts).cast("int"))
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it is small enough; otherwise return it unchanged for a shuffle join with skew handling."""
    broadcast_df = try_broadcast(df, max_rows)
    return df if broadcast_df is None else broadcast_df
