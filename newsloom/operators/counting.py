"""Frequency counts and summary metrics. The count column is always ``n``, and ties are broken by ascending value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import strip
from newsloom.operators.ranking import with_running_total, top_rows
from newsloom.operators.shaping import add_pushdown_barrier, union_by_name
from newsloom.schema import INGEST_SEQ_COLUMN


def value_counts_with_nulls(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Count rows per distinct value of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct non-null value of ``column``."""
    return value_counts_with_nulls(df.filter(F.col(column).isNotNull()), column)


def count_each(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Return ``value_counts`` for each of ``columns``. Within one query, the results share one scan and one shuffle."""
    grouped = df.groupingSets([[name] for name in columns], *columns)
    counts = add_pushdown_barrier(grouped.agg(F.count("*").alias("n")))
    return {
        name: counts.filter(F.col(name).isNotNull()).select(name, "n")
        for name in columns
    }


def complete_count_grid(counts: DataFrame, **axes: Column) -> DataFrame:
    """Sum ``n`` for every combination of two ``axes``, filling missing combinations with 0.

    Each axis maps a column name to an aggregate over ``counts`` that lists its values, such as labels or weeks. The
    data is repartitioned by the first axis and each task generates its own zero rows, so those are never shuffled.
    """
    (row_key, row_values), (col_key, col_values) = axes.items()
    counts = add_pushdown_barrier(
        counts.groupBy(row_key, col_key).agg(F.sum("n").alias("n"))
    )
    grid_rows = union_by_name(
        counts, counts.select(F.explode(row_values).alias(row_key))
    )
    grouped = grid_rows.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, row_key
    ).groupBy(row_key)
    missing = F.array_except(counts.select(col_values).scalar(), "filled")
    zeros = grouped.agg(F.collect_list(col_key).alias("filled")).select(
        row_key, F.explode(missing).alias(col_key)
    )
    return union_by_name(counts, zeros.withColumn("n", F.lit(0)))


def top_k_counts(
    counts: DataFrame, column: str, k: int = 10, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` largest ``counts``, overall or per ``keys``, as ``(keys, position, column, n)``."""
    return top_rows(counts, [F.desc("n"), F.asc_nulls_last(column)], k, keys).select(
        *keys, "position", column, "n"
    )


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``column``."""
    return top_k_counts(value_counts(df, column), column, k)


def keep_top_groups(
    counts: DataFrame, column: str, k: int = 5
) -> tuple[DataFrame, list]:
    """Filter ``counts`` to the ``k`` non-null values with the highest totals. Return the rows and those values."""
    totals = (
        counts.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum("n").alias("n"))
    )
    top_keys = [row[column] for row in totals.orderBy(F.desc("n"), column).take(k)]
    return counts.filter(F.col(column).isin(top_keys)), top_keys


def overview_kpis(
    df: DataFrame, metrics: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_articles`` and a distinct non-null count for each ``{name: column}`` in ``metrics``."""
    distinct_counts = [
        F.count_distinct(column).alias(name) for name, column in metrics.items()
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("n_articles"), *distinct_counts)


def kpis_from_counts(
    counts: Mapping[str, DataFrame], metrics: Mapping[str, str]
) -> DataFrame:
    """Compute the overview KPIs as ``(item, n)`` rows from ``count_each`` output. The columns must have no nulls."""
    stacked = union_by_name(
        *[
            counts[column].select(F.lit(name).alias("item"), "n")
            for name, column in metrics.items()
        ]
    )
    article_count = F.coalesce(
        F.sum(F.when(F.col("item") == next(iter(metrics)), F.col("n"))), F.lit(0)
    )
    distinct_counts = [
        F.count_if(F.col("item") == name).alias(name) for name in metrics
    ]
    kpis = stacked.agg(article_count.alias("articles"), *distinct_counts)
    return kpis.unpivot([], kpis.columns, "item", "n")


def facet_values(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each facet as ``(facet, item, position)``, ranked in ascending order.

    Values get a global row number from a range-partitioned running total, which is then offset to start at 1 per facet.
    """
    items = (
        df.unpivot([], list(facets), "facet", "item")
        .filter(F.col("item").isNotNull())
        .distinct()
    )
    keyed = items.withColumns({"key": F.struct("facet", "item"), "one": F.lit(1)})
    numbered = with_running_total(keyed, "one", "key", "number")
    # Safe to broadcast: there is only one row per facet.
    offsets = F.broadcast(numbered.groupBy("facet").agg(F.min("number").alias("first")))
    return numbered.join(offsets, "facet").select(
        "facet", "item", F.expr("number - first + 1").alias("position")
    )


def preview(df: DataFrame, n: int, order_by: str = INGEST_SEQ_COLUMN) -> DataFrame:
    """Return the first ``n`` rows in ``order_by`` order, with their ``position``."""
    return top_rows(df, [order_by], n)


def first_seen_values(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """Return the first ``k`` distinct stripped non-null values of ``column``, each with its earliest ``ingest_seq``."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(strip(column).alias(column))
    return preview(grouped.agg(F.min(INGEST_SEQ_COLUMN).alias(INGEST_SEQ_COLUMN)), k)


def dataset_summary(df: DataFrame) -> DataFrame:
    """Return one row with ``total_records`` and ``sources``, a map of row counts per non-null ``source_system``."""
    source_entry = F.when(
        F.col("source_system").isNotNull(), F.struct("source_system", "n")
    )
    return value_counts_with_nulls(df, "source_system").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"),
        F.map_from_entries(F.sort_array(F.collect_list(source_entry))).alias("sources"),
    )


def stack_report_sections(
    tables: Mapping[str, DataFrame], section_col: str = "section"
) -> DataFrame:
    """Union ``tables`` into one ``(section_col, item, n)`` report, casting items to string.

    The last two columns of each table must be the item and ``n``.
    """
    return union_by_name(
        *[
            table.select(
                F.lit(name).alias(section_col),
                F.col(table.columns[-2]).cast("string").alias("item"),
                "n",
            )
            for name, table in tables.items()
        ]
    )
