"""Search, filter and export archived articles using dashboard display values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import conform, counting, filters
from newsloom.operators.filters import FOCUS_COUNTRIES, Selection
from newsloom.operators.shaping import union_by_name
from newsloom.sources.tables import read_table, read_table_repartitioned
from newsloom.sources.text_files import read_csv, write_csv
from newsloom.workspace import new_shared_path

EXPORT_SELECTION = Selection(
    countries=FOCUS_COUNTRIES, start=date(2026, 3, 1), end=date(2026, 4, 23)
)


def _read_serving_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.prepare_for_dashboard(read_table(spark, data_dir, "stored_articles"))


def search_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "border|café|trade (plan|deal)",
) -> DataFrame:
    """Find articles from the focus countries whose title matches a regular expression."""
    focus_articles = filters.filter_focus(
        conform.resolve_country(read_table(spark, data_dir, "stored_articles"))
    )
    return filters.search_title(focus_articles, pattern).select(
        "article_id", "published_at", "title", "country", "url"
    )


def search_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "vaccine|technology (china|united states)",
) -> DataFrame:
    """Search the combined title, description, category and country, and return the matching articles."""
    return filters.article_listing(
        filters.search_articles(_read_serving_archive(spark, data_dir), pattern),
        "article_id",
    )


def _match_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = conform.prepare_for_dashboard(
        read_table_repartitioned(spark, data_dir, "stored_articles")
    )
    return filters.match_views(articles, read_table(spark, data_dir, "saved_views"))


def filter_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles matching each saved view's facet, search and date filters."""
    return filters.article_listing(
        _match_saved_views(spark, data_dir), "view_id", "article_id"
    )


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overview KPIs for all saved views, with zeros for views that match no articles."""
    distinct_columns = {
        "n_sources": "source_system",
        "n_domains": "domain",
        "n_countries": "country",
    }
    kpis = counting.overview_kpis(
        _match_saved_views(spark, data_dir), distinct_columns, ["view_id"]
    )
    return (
        read_table(spark, data_dir, "saved_views")
        .select("view_id")
        .join(kpis, "view_id", "left")
        .fillna(0)
    )


def export_filtered_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    selection: Selection = EXPORT_SELECTION,
) -> DataFrame:
    """Export all columns of the selected articles to CSV and read the export back."""
    path = f"{out_dir or new_shared_path(spark, 'export')}/filtered_articles"
    articles = read_table(
        spark, data_dir, "stored_articles", selection.start, selection.end
    )
    selected = filters.apply_selection(
        conform.prepare_for_dashboard(articles), selection
    )
    write_csv(selected, path)
    return read_csv(spark, path, selected.schema)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the source, category and country filters."""
    return counting.facet_values(
        _read_serving_archive(spark, data_dir), ["source_system", "category", "country"]
    )


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and archived articles by display country, using the topic country if the table has one."""
    countries = [
        conform.resolve_country(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "country"
        )
        for name in ("raw_articles", "stored_articles")
    ]
    return counting.value_counts_with_nulls(
        union_by_name(*countries), "table_name", "country"
    )


def top_outlets_by_country(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` outlets per country by article count."""
    counts = counting.value_counts_with_nulls(
        _read_serving_archive(spark, data_dir), "country", "source_name"
    )
    return counting.top_k_counts(counts, "source_name", k, ["country"])
