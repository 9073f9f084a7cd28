"""Time series of article volume.

Rows are aggregated first, so window functions and gap filling process at most one row per key and day. Group sizes
are therefore bounded by the date range rather than the table size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import day_of, week_end
from newsloom.operators.conform import drop_invalid_dates
from newsloom.operators.counting import (
    complete_count_grid,
    keep_top_groups,
    top_k_counts,
    value_counts_with_nulls,
)
from newsloom.operators.filters import filter_date_range


def count_by_day(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count articles per UTC day as ``(keys, date, n)``, omitting empty days and undated rows."""
    dated = drop_invalid_dates(df.select(*keys, "published_at"))
    return value_counts_with_nulls(dated, *keys, day_of("published_at").alias("date"))


def fill_date_gaps(
    counts: DataFrame, keys: Sequence[str] = (), date_col: str = "date", step: int = 1
) -> DataFrame:
    """Add zero-count rows for missing dates between each key's first and last ``date_col``, every ``step`` days."""
    gap = F.datediff(
        F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), date_col
    )
    with_gaps = counts.withColumn("gap", F.coalesce(gap, F.lit(step)))
    return with_gaps.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("gap") - 1, F.lit(step))).alias("ahead"),
    ).select(
        *keys,
        F.date_add(date_col, "ahead").alias(date_col),
        F.when(F.col("ahead") == 0, F.col("n")).otherwise(0).alias("n"),
    )


def count_by_day_dense(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``count_by_day`` with missing days zero-filled between each key's first and last date."""
    return fill_date_gaps(count_by_day(df, keys), keys)


def roll_up_weeks(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up daily counts to zero-filled ``(keys, week_end, n)``. Weeks run from Monday to Sunday (``week_end``)."""
    weekly = daily.groupBy(*keys, week_end("date").alias("week_end")).agg(
        F.sum("n").alias("n")
    )
    return fill_date_gaps(weekly, keys, "week_end", 7)


def count_by_week(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count articles per week, zero-filling gaps between each key's first and last week."""
    return roll_up_weeks(count_by_day(df, keys), keys)


def compute_weekly_shares(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``(label_col, week_end, n, share)`` for every label and every week in the table's date range.

    ``label_col`` must have low cardinality. ``share`` is the fraction of the week's articles, or null in an empty week.
    """
    dated = drop_invalid_dates(df.select(label_col, "published_at"))
    counts = value_counts_with_nulls(
        dated, label_col, week_end("published_at").alias("week_end")
    )
    weeks = F.sequence(F.min("week_end"), F.max("week_end"), F.expr("interval 7 days"))
    filled = complete_count_grid(
        counts, **{label_col: F.collect_set(label_col), "week_end": weeks}
    )
    return filled.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("week_end")))
    )


def with_moving_average(
    daily: DataFrame,
    window_size: int,
    keys: Sequence[str] = (),
    output_col: str = "moving_avg",
) -> DataFrame:
    """Add the moving average of ``n`` over the last ``window_size`` rows (not days); null until the window is full."""
    window = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - window_size, 0)
    return daily.withColumn(
        output_col,
        F.when(F.count("n").over(window) == window_size, F.avg("n").over(window)),
    )


def compute_volume_trend(
    df: DataFrame, window_size: int = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(keys, date, n, moving_avg)`` for days with articles. The moving average skips missing days."""
    return with_moving_average(count_by_day(df, keys), window_size, keys)


def smooth_daily_counts(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return zero-filled daily counts in a date range with a two-day mean, ``smoothed``; drop each key's first day."""
    daily = count_by_day_dense(filter_date_range(df, start, end), keys)
    return with_moving_average(daily, 2, keys, "smoothed").filter(
        F.col("smoothed").isNotNull()
    )


def get_peak_days(daily: DataFrame, k: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` days in ``daily`` with the most articles, breaking ties by earliest date."""
    return top_k_counts(daily, "date", k, keys)


def compute_country_trends(
    daily_by_country: DataFrame, k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Compute daily counts for the top ``k`` countries, zero-filled over the days when any of them has articles.

    Return both long format, ``(date, country, n)``, and wide format, with one column per country.
    """
    counts, top_countries = keep_top_groups(daily_by_country, "country", k)
    long_df = complete_count_grid(
        counts, date=F.collect_set("date"), country=F.collect_set("country")
    )
    wide_df = (
        counts.groupBy("date")
        .pivot("country", top_countries)
        .sum("n")
        .toDF("date", *_to_column_names(top_countries))
    )
    return long_df, wide_df.fillna(0)


def _to_column_names(countries: Sequence[str]) -> list[str]:
    """Convert raw values to non-empty, case-insensitively unique column names by appending underscores as needed."""
    names: list[str] = []
    for name in countries:
        while name.lower() in {"", "date", *map(str.lower, names)}:
            name += "_"
        names.append(name)
    return names
