"""Approximate aggregations using mergeable sketches, which shuffle fixed-size summaries instead of distinct values."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.counting import value_counts_with_nulls
from newsloom.workspace import materialize

log = logging.getLogger(__name__)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch tracking k items overcounts by at most 3.5 * 0.75 / k of its input count. It reports items
# whose estimate is at least twice its actual error, so its smallest estimate also bounds that error.
_FREQUENT_ITEMS_ERROR = 2 * 3.5 * 0.75
# Number of intermediate merge groups, so that no single task receives a sketch from every other task.
_MERGE_GROUPS = 256


def approx_distinct_by_period(
    df: DataFrame,
    period_col: str,
    distinct_cols: Mapping[str, str],
    overall_label: str = "all",
) -> DataFrame:
    """Return exact ``n_rows`` and estimated non-null distinct counts for ``{name: column}``, per period and overall."""
    # Hash the values first: the sketch ignores empty strings, which must count as a distinct value here.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_BITS
        ).alias(name)
        for name, column in distinct_cols.items()
    ]
    by_period = df.groupBy(period_col).agg(F.count("*").alias("n_rows"), *sketches)
    with_overall = by_period.withColumn(
        period_col,
        F.explode(F.array(F.col(period_col).cast("string"), F.lit(overall_label))),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    ]
    return with_overall.groupBy(period_col).agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def find_heavy_hitters(
    df: DataFrame, items: Column, min_share: float, tolerance: float, max_tracked: int
) -> DataFrame:
    """Return ``(item, n, n_total)`` for items that occur in at least ``min_share`` of the ``n_total`` rows.

    ``items`` is an array of distinct strings per row. The error in ``n`` is at most ``tolerance * n_total``, and no
    item below ``min_share - 2 * tolerance`` is reported. Fall back to exact counts if ``max_tracked`` is too small.
    """
    exploded = df.select(F.posexplode_outer(items).alias("place", "item"))
    is_row_start = F.coalesce("place", F.lit(0)) == 0
    grouped = exploded.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("merge_group")
    sketches = grouped.agg(
        F.call_function(
            "approx_top_k", F.col("item"), F.lit(max_tracked), F.lit(max_tracked)
        ).alias("estimates"),
        F.count_if(is_row_start).alias("n_total"),
        F.count("item").alias("n_items"),
    )
    sketches = materialize(sketches, "sketches")
    error_bound = F.least(
        _FREQUENT_ITEMS_ERROR * F.col("n_items") / max_tracked,
        F.array_min("estimates.count"),
    )
    n_total, max_error = (
        total or 0
        for total in sketches.agg(F.sum("n_total"), F.sum(error_bound)).first()
    )
    if max_error <= tolerance * n_total:
        counts = (
            sketches.select(F.inline("estimates"))
            .groupBy("item")
            .agg(F.sum("count").alias("n"))
        )
    else:
        log.warning(
            "%d counters are too few for a tolerance of %s; counting exactly",
            max_tracked,
            tolerance,
        )
        counts = value_counts_with_nulls(exploded, "item")
    frequent = counts.filter(
        F.col("item").isNotNull() & (F.col("n") >= (min_share - tolerance) * n_total)
    )
    return frequent.withColumn("n_total", F.lit(n_total).cast("bigint"))
