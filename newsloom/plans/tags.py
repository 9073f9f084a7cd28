"""Tag articles by keyword and track tag trends over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import article_text
from newsloom.operators import tagging
from newsloom.operators.series import compute_weekly_shares
from newsloom.operators.shaping import with_columns_no_pushdown
from newsloom.schema import INGEST_SEQ_COLUMN
from newsloom.sources.tables import (
    read_keyword_rules,
    read_lexicons,
    read_table_repartitioned,
    write_table,
)
from newsloom.workspace import new_shared_path

ENRICHED_COLUMNS = (
    "article_id",
    "published_at",
    "source_system",
    "text",
    "category",
    "country",
    "inferred_country",
    "country_for_ml",
)


def tag_country_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw article with a country using the first matching keyword rule."""
    country = tagging.country_first_match(
        article_text(), read_lexicons(spark, data_dir).feed_country
    )
    return read_table_repartitioned(spark, data_dir, "raw_articles").select(
        INGEST_SEQ_COLUMN, country.alias("country")
    )


def tag_category_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw article with the category that has the highest keyword score."""
    best_match = tagging.category_by_score(
        article_text(), read_lexicons(spark, data_dir).category
    )
    tagged = with_columns_no_pushdown(
        read_table_repartitioned(spark, data_dir, "raw_articles"), best=best_match
    )
    return tagged.select(
        INGEST_SEQ_COLUMN, F.col("best.label").alias("category"), "best.score"
    )


def tag_country_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw article with the country that has the highest keyword score, falling back to the feed's country."""
    best_match = tagging.country_by_score(
        article_text(title_repeat=2), read_lexicons(spark, data_dir).text_country
    )
    return with_columns_no_pushdown(
        read_table_repartitioned(spark, data_dir, "raw_articles"), best=best_match
    ).select(
        INGEST_SEQ_COLUMN,
        F.col("best.label").alias("inferred_country"),
        "best.score",
        tagging.coalesce_country("best.label", "country").alias("country_for_ml"),
    )


def enrich_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dated articles with their keyword-based category and country, for term ranking, models and forecasts."""
    out_dir = out_dir or new_shared_path(spark, "enrich")
    enriched = tagging.enrich_articles(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_lexicons(spark, data_dir),
    )
    return write_table(enriched.select(*ENRICHED_COLUMNS), f"{out_dir}/enriched")


def category_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly article count and share of each keyword category."""
    articles = read_table_repartitioned(spark, data_dir, "stored_articles")
    return compute_weekly_shares(
        tagging.with_category(articles, read_lexicons(spark, data_dir).category),
        "category",
    )


def keyword_weekly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles matching each keyword rule per week."""
    return tagging.count_weekly_rule_matches(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_keyword_rules(spark, data_dir),
    )
