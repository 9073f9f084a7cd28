import pytest
from pyspark.sql import functions as F

from newsloom.operators.sketches import approx_distinct_by_period, find_heavy_hitters
from newsloom.plans import estimates
from newsloom.plans.sql import expand_sql
from tests.support import rows, run_sql, table, to_sorted_tuples


def check_heavy_hitters(
    reported: list[tuple], exact_counts: dict, total: int, min_share: float
) -> None:
    items = {item for item, *_ in reported}
    assert (
        items
        >= {item for item, n in exact_counts.items() if n >= min_share * total}
        != set()
    )
    for item, n, n_total in reported:
        assert n_total == total
        assert exact_counts[item] >= 0.8 * min_share * total
        assert abs(n - exact_counts[item]) <= 0.1 * min_share * total


def test_top_domains(spark, data_dir):
    counts_sql = "SELECT domain, count(*) FROM raw_articles WHERE domain IS NOT NULL GROUP BY domain"
    exact_counts = dict(to_sorted_tuples(run_sql(data_dir, counts_sql)))
    check_heavy_hitters(
        rows(estimates.approx_top_domains(spark, data_dir)),
        exact_counts,
        sum(exact_counts.values()),
        0.005,
    )


def test_frequent_terms(spark, data_dir):
    counts_sql = expand_sql(
        "SELECT term, count(*) FROM archive_terms WHERE form = 'plain' GROUP BY term"
    )
    total = run_sql(data_dir, "FROM stored_articles").num_rows
    exact_counts = dict(to_sorted_tuples(run_sql(data_dir, counts_sql)))
    check_heavy_hitters(
        rows(estimates.approx_frequent_ngrams(spark, data_dir)),
        exact_counts,
        total,
        0.01,
    )


@pytest.mark.parametrize("tracked", [1500, 4])
def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(
    spark, many_partitions, caplog, tracked
):
    item_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 13 = 0 THEN 'even' WHEN id < 5000 THEN 'burst' ELSE string(id) END"
    items_df = spark.range(60_000, numPartitions=3).selectExpr(f"{item_expr} AS item")
    reported = rows(find_heavy_hitters(items_df, F.array("item"), 0.05, 0.005, tracked))
    check_heavy_hitters(
        reported, dict(rows(items_df.groupBy("item").count())), 60_000, 0.05
    )
    assert ("counting exactly" in caplog.text) == (tracked == 4)


def test_empty_input_has_no_heavy_hitters(spark):
    assert (
        rows(
            find_heavy_hitters(
                table(spark, "item string", []), F.array("item"), 0.05, 0.005, 1500
            )
        )
        == []
    )


def test_distinct_estimates_are_within_three_percent(spark, data_dir):
    counts_sql = """
        SELECT coalesce((date_trunc('week', published_at)::date + 6)::text, 'all'), count(*),
               count(DISTINCT url), count(DISTINCT domain), count(DISTINCT source_name)
        FROM timed_rows WHERE published_at IS NOT NULL GROUP BY ROLLUP (date_trunc('week', published_at))
    """
    assert rows(estimates.approx_overview_kpis(spark, data_dir)) == [
        (period, n_rows, *[pytest.approx(n, rel=0.03) for n in distinct_counts])
        for period, n_rows, *distinct_counts in to_sorted_tuples(
            run_sql(data_dir, expand_sql(counts_sql))
        )
    ]


def test_distinct_count_includes_empty_string_and_ignores_null(spark):
    urls_df = table(
        spark, "week string, url string", [("1", ""), ("2", ""), ("3", None)]
    )
    estimates_df = approx_distinct_by_period(urls_df, "week", {"n_urls": "url"})
    assert rows(estimates_df) == [("1", 1, 1), ("2", 1, 1), ("3", 1, 0), ("all", 3, 1)]
