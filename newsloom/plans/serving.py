"""Load the serving table and answer API requests with parameterized SQL.

Each request queries the catalog table named by ``table``, defaulting to the archive in the data directory.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.json_text import to_json_record
from newsloom.jvm import read_text_file, write_text_file
from newsloom.operators.ranking import MAX_MERGED_ROWS, newest_first, top_rows
from newsloom.sources.article_store import ArticleStore, register_articles_table
from newsloom.sources.ordered import write_ordered
from newsloom.sources.tables import has_table, read_table, write_table
from newsloom.sources.text_files import write_json
from newsloom.workspace import new_shared_path, new_scratch_dir

ALL_ARTICLES_SQL = "SELECT * FROM IDENTIFIER(:table)"
ARTICLES_BY_CATEGORY_SQL = "SELECT * FROM IDENTIFIER(:table) WHERE category = :category"
CATEGORY_COUNTS_SQL = (
    "SELECT category, count(*) AS n FROM IDENTIFIER(:table) GROUP BY category"
)


def open_store(
    spark: SparkSession, path: str, table: str | None = None
) -> ArticleStore:
    """Open the serving table at ``path`` as ``table``. The default name is derived from a hash of the path."""
    return ArticleStore.open(
        spark,
        table or f"articles_{hashlib.sha256(path.encode()).hexdigest()[:12]}",
        path,
    )


def load_article_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Load archived and raw articles into the SQL serving table, inserting only new URLs.

    The table is seeded from the archive only once. Its default name is derived from its path.
    """
    path = f"{out_dir or new_shared_path(spark, 'store')}/articles"
    store = open_store(spark, path, table)
    raw_articles = read_table(spark, data_dir, "raw_articles")
    needs_seed = read_text_file(spark, f"{path}/_seeded") is None and has_table(
        spark, data_dir, "stored_articles"
    )
    seed_dfs = [read_table(spark, data_dir, "stored_articles")] if needs_seed else []
    for articles in seed_dfs:
        store.copy_in(articles)
        write_text_file(spark, f"{path}/_seeded", data_dir)
    store.load(raw_articles)
    store.verify(*seed_dfs, raw_articles)
    return store.read()


def _run_query(
    spark: SparkSession, data_dir: str, table: str | None, query: str, **params: object
) -> DataFrame:
    table = table or register_articles_table(spark, data_dir)
    return spark.sql(query, {"table": table, **params})


def serve_latest_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int | None = 10,
    table: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` articles (all if ``None``), each with its JSON ``record``."""
    articles = _run_query(spark, data_dir, table, ALL_ARTICLES_SQL)
    if limit is not None and limit <= MAX_MERGED_ROWS:
        latest = top_rows(articles, newest_first("article_id"), limit)
    else:
        latest = write_ordered(
            articles, newest_first("article_id"), new_scratch_dir(spark, "latest")
        )
        latest = latest if limit is None else latest.filter(latest["position"] <= limit)
    record = to_json_record(articles.columns).alias("record")
    return latest.select(
        "position", "article_id", "published_at", "title", "url", record
    )


def serve_category_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category: str = "technology",
    table: str | None = None,
) -> DataFrame:
    """Return all articles that match ``category`` exactly, newest first, and export them as JSON records."""
    out_dir = out_dir or new_shared_path(spark, "category")
    articles = _run_query(
        spark, data_dir, table, ARTICLES_BY_CATEGORY_SQL, category=category
    )
    ordered = write_ordered(
        articles, newest_first("article_id"), f"{out_dir}/category_articles"
    )
    write_json(ordered, f"{out_dir}/category_articles_json")
    return ordered


def serve_category_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Return article counts by exact category value and export them as JSON records."""
    out_dir = out_dir or new_shared_path(spark, "category")
    counts = write_table(
        _run_query(spark, data_dir, table, CATEGORY_COUNTS_SQL),
        f"{out_dir}/category_counts",
    )
    write_json(counts, f"{out_dir}/category_counts_json")
    return counts
