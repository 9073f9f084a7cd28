"""Jobs that build the three dashboards' tables. Each returns its panels as ``(panel, item, n)`` and writes its listing.

Panels are aggregated from the written listing, so the selection filters, including text search, are evaluated once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import panels
from newsloom.operators.filters import SHORT_LISTING_COLUMNS, Selection, article_listing
from newsloom.operators.forecasting import forecast_volume
from newsloom.operators.shaping import union_by_name
from newsloom.operators.tagging import enrich_articles
from newsloom.operators.tfidf import store_documents
from newsloom.operators.training import train_text_model
from newsloom.plans.models import TEXT_TARGETS
from newsloom.plans.terms import rank_category_terms
from newsloom.schema import INGEST_SEQ_COLUMN, GDELT, NEWSAPI, WORLDNEWS
from newsloom.sources.model_store import store_evaluation
from newsloom.sources.tables import (
    read_lexicons,
    read_stop_words,
    read_table,
    read_table_repartitioned,
    write_table,
)
from newsloom.workspace import new_shared_path, run_concurrently

EXPLORE_SELECTION = Selection(
    sources=(NEWSAPI, GDELT, WORLDNEWS),
    categories=("broad_news", "geopolitics", "technology"),
    search="border|trade|election",
    start=date(2026, 3, 1),
    end=date(2026, 4, 23),
)
FOCUS_SELECTION = Selection()
TOPIC_SELECTION = Selection(sources=(NEWSAPI, WORLDNEWS))


def explore_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selection = EXPLORE_SELECTION,
) -> DataFrame:
    """Build panels for the selected archive articles: KPIs, feeds, daily volume, top domains and top countries."""
    out_dir = out_dir or new_shared_path(spark, "explore")
    articles = read_table(
        spark, data_dir, "stored_articles", selection.start, selection.end
    )
    selected = panels.select_explore_articles(articles, selection)
    return panels.build_explore_panels(
        write_table(article_listing(selected, "article_id"), f"{out_dir}/listing")
    )


def focus_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selection = FOCUS_SELECTION,
    focus_only: bool = False,
) -> DataFrame:
    """Build weekly panels from raw articles for the focus countries, or for all countries if none of them appears."""
    out_dir = out_dir or new_shared_path(spark, "focus")
    selected = panels.select_focus_articles(
        read_table(spark, data_dir, "raw_articles"), selection, focus_only
    )
    return panels.build_focus_panels(
        write_table(article_listing(selected, INGEST_SEQ_COLUMN), f"{out_dir}/listing")
    )


def topic_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selection = TOPIC_SELECTION,
    cap: int | None = None,
) -> DataFrame:
    """Build panels for the selected archive articles by keyword category and effective country.

    Also write the selection's five-day forecast and top terms, and both text models with their evaluations. The
    models are trained on the full archive, with at most ``cap`` articles per class.
    """
    out_dir = out_dir or new_shared_path(spark, "topics")
    stop_words = read_stop_words(spark, data_dir)
    enriched = enrich_articles(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_lexicons(spark, data_dir),
    )
    flagged = enriched.withColumn(
        "selected", selection.condition(enriched["text"], country="country_for_ml")
    )
    passthrough_cols = ["article_id", "has_text", "selected", *SHORT_LISTING_COLUMNS]
    documents = store_documents(flagged, "text", stop_words, passthrough_cols)
    selected = documents.filter("selected")

    def write_listing_and_forecast() -> DataFrame:
        listing = write_table(
            article_listing(selected, columns=SHORT_LISTING_COLUMNS),
            f"{out_dir}/listing",
        )
        write_table(forecast_volume(listing), f"{out_dir}/forecast")
        return listing

    def train(target: str) -> None:
        store_evaluation(
            train_text_model(documents, "article_id", target, stop_words, cap),
            f"{out_dir}/text_{target}",
        )

    listing, *_ = run_concurrently(
        spark,
        write_listing_and_forecast,
        lambda: write_table(rank_category_terms(selected), f"{out_dir}/top_terms"),
        *[partial(train, target) for target in TEXT_TARGETS],
    )
    return panels.build_topic_panels(listing)


def dashboard_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the filter options, default selections and date bounds for the topic and focus dashboards."""
    enriched = enrich_articles(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_lexicons(spark, data_dir),
    )
    topic, focus = run_concurrently(
        spark,
        partial(panels.topic_choices, enriched),
        partial(panels.focus_choices, read_table(spark, data_dir, "raw_articles")),
    )
    return union_by_name(
        topic.select(F.lit("topic").alias("dashboard"), "*"),
        focus.withColumn("dashboard", F.lit("focus")),
    )
