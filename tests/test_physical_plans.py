"""Test physical plans for regressions that only show at scale: shuffles, scans, pushdown and broadcasts."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from newsloom.cli import find_jobs
from newsloom.jvm import has_data
from newsloom.operators import shaping
from newsloom.operators.merging import get_new_articles
from newsloom.session import defaults
from newsloom.sources.tables import read_table
from newsloom.workspace import (
    new_shared_path,
    materialize,
    materialize_steps,
    get_shared_dir,
    run_concurrently,
    temporary_tables,
)

JOBS = find_jobs()


def capture_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    # AQE also prints the initial plan of the query and each subquery, so strip those subtrees by indentation.
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", capsys.readouterr().out
    )


@pytest.fixture
def all_plans(spark, data_dir, monkeypatch, capsys):
    """Return a function that runs a job and captures all its query plans, including those of intermediate tables."""

    def patch_with_explain(cls: type, action: str, get_df) -> None:
        original = getattr(cls, action)
        monkeypatch.setattr(
            cls,
            action,
            lambda self, *args: get_df(self).explain("formatted")
            or original(self, *args),
        )

    def capture_plans(job_name: str) -> str:
        JOBS[job_name](spark, data_dir).collect()
        return capsys.readouterr().out

    patch_with_explain(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "toArrow"):
        patch_with_explain(type(spark.range(0)), action, lambda df: df)
    return capture_plans


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("tag_country_by_score", 1, 0),
        ("search_articles", 1, 0),
        ("filter_saved_views", 1, 0),
        ("serve_latest_articles", 1, 0),
        ("sort_newest_first", 1, 0),
        ("stratified_split", 1, 0),
        ("dedup_by_url", 1, 1),
        ("ngram_counts", 1, 1),
        ("tfidf_weights", 1, 0),
        ("top_outlets_by_country", 1, 2),
        ("rule_confusion_matrix", 1, 4),
        ("explore_dashboard", 1, 3),
        ("feed_overlap", 1, 8),
    ],
)
def test_final_plan_scan_and_shuffle_counts(
    spark, data_dir, capsys, name, scans, shuffles
):
    plan = capture_final_plan(JOBS[name](spark, data_dir), capsys)
    assert plan.count("FileScan") == scans
    assert plan.count("- Exchange ") <= shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "id_column"),
    [("sort_newest_first", "ingest_seq"), ("stratified_split", "article_id")],
)
def test_jobs_do_not_shuffle_articles_to_single_partition(all_plans, name, id_column):
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: SinglePartition", all_plans(name)
    )
    assert exchange_inputs and not any(
        f"{id_column}#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("name", ["tfidf_weights", "top_ngrams_by_category"])
def test_term_weighting_does_not_shuffle_documents(all_plans, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", all_plans(name))
    assert exchange_inputs and not any(
        "article_id" in columns for columns in exchange_inputs
    )


def test_topic_dashboard_reuses_counts_across_steps(all_plans):
    scanned_tables = re.findall(
        r"Location: \w+ \[\S*/(documents|predictions)-", all_plans("topic_dashboard")
    )
    # One scan for the listing, three for the top terms, and seven for each model.
    assert 0 < scanned_tables.count("documents") <= 18
    # Each model's predictions are counted once and exported once.
    assert scanned_tables.count("predictions") <= 4


def test_dedup_uses_partial_aggregation_before_shuffle(spark, data_dir, capsys):
    _, before_shuffle = capture_final_plan(
        JOBS["dedup_by_url"](spark, data_dir), capsys
    ).split("Exchange ")
    assert "partial_min_by" in before_shuffle


def test_merge_shuffles_each_join_side_once(spark, data_dir, capsys):
    incoming, stored = (
        read_table(spark, data_dir, name)
        for name in ("raw_articles", "stored_articles")
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        get_new_articles(incoming, stored).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_broadcasts_only_within_size_limits(spark, monkeypatch):
    df = spark.range(100)
    assert shaping.try_broadcast(df, 100).count() == 100
    assert shaping.broadcast_if_small(df, 99) is df
    assert (
        shaping.try_broadcast(df.selectExpr("repeat('x', 20 * int(id)) AS wide"))
        is None
    )
    assert shaping.try_broadcast(df.limit(0)).count() == 0
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 10)
    assert shaping.broadcast_if_small(df) is df


@pytest.mark.parametrize("is_small", [True, False])
def test_aggregate_is_materialized_in_memory_only_if_small(
    spark, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 10)
    counts = shaping.materialize_aggregate(
        spark.range(9).selectExpr("nullif(id % 2, 0) AS key").groupBy("key").count()
    )
    assert dict(counts.collect()) == {None: 5, 1: 4}
    assert bool(counts.inputFiles()) != is_small


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        shaping.collect_bounded(spark.range(4), 3, "things")


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    def exists(df) -> bool:
        return has_data(spark, df.inputFiles()[0])

    def run_steps():
        inner_dfs.extend(
            run_concurrently(spark, lambda: materialize(outer_df, "inner"))
        )
        return inner_dfs[0]

    outer_df = materialize(spark.range(3), "earlier")
    inner_dfs = []
    with temporary_tables(spark):
        result = materialize_steps(spark, run_steps, "result")
        assert result.count() == 3 and not exists(inner_dfs[0])
    assert exists(outer_df) and not exists(result)


def test_temporary_table_paths_use_checkpoint_dir(spark):
    assert new_shared_path(spark, "a") != new_shared_path(spark, "a")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_shared_path(cluster_session, "a").startswith("hdfs:///shared/a-")
    cluster_session.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
