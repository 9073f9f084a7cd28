"""Dashboard filters and panels. Panels are ``(panel, item, n)`` rows computed in one pass over the articles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import day_of
from newsloom.operators.conform import (
    FOCUS_PROFILE,
    drop_missing,
    prepare_for_dashboard,
)
from newsloom.operators.counting import (
    stack_report_sections,
    count_each,
    facet_values,
    kpis_from_counts,
    top_k_counts,
)
from newsloom.operators.filters import (
    FOCUS_COUNTRIES,
    Selection,
    apply_selection,
    filter_focus,
)
from newsloom.operators.series import fill_date_gaps, roll_up_weeks
from newsloom.operators.shaping import union_by_name
from newsloom.workspace import materialize

_FACETS = ("source_system", "category", "country")
# KPIs shown alongside the article count, each mapped to the column whose distinct values it counts.
_OUTLET_METRICS = {
    "sources": "source_system",
    "domains": "domain",
    "countries": "country",
}
_TOPIC_METRICS = {
    "sources": "source_system",
    "countries": "country_for_ml",
    "categories": "category",
}

_Tables = dict[str, DataFrame]


def select_explore_articles(df: DataFrame, selection: Selection) -> DataFrame:
    """Return the articles matching ``selection``, normalized for display."""
    return apply_selection(prepare_for_dashboard(df), selection)


def select_focus_articles(
    df: DataFrame, selection: Selection, focus_only: bool = False
) -> DataFrame:
    """Return the focus dashboard's articles that match ``selection`` and have a valid date. Search covers titles only.

    If ``selection`` does not specify countries, default to the focus countries, or to all countries if none of those
    are present. ``focus_only`` always excludes non-focus countries.
    """
    articles = prepare_for_dashboard(df, FOCUS_PROFILE)
    if focus_only or selection.countries is None:
        articles = filter_focus(articles, fallback_all=not focus_only)
    return drop_missing(
        apply_selection(articles, selection, searched=["title"]), ["published_at"]
    )


def build_explore_panels(articles: DataFrame) -> DataFrame:
    """Build panels for KPIs, feeds, gap-filled daily volume, top domains and top countries."""
    counts, panels = _build_common_panels(articles, _OUTLET_METRICS)
    return stack_report_sections(
        panels | _build_top_n_panels(counts) | {"day": fill_date_gaps(counts["date"])},
        "panel",
    )


def build_focus_panels(articles: DataFrame) -> DataFrame:
    """Build panels for KPIs, feeds, gap-filled weekly volume, top domains, top countries and focus countries."""
    counts, panels = _build_common_panels(articles, _OUTLET_METRICS)
    focus_summary = filter_focus(counts["country"])
    panels |= _build_top_n_panels(counts) | {
        "week": roll_up_weeks(counts["date"]),
        "focus": focus_summary,
    }
    return stack_report_sections(panels, "panel")


def build_topic_panels(articles: DataFrame) -> DataFrame:
    """Build panels for KPIs, feeds, keyword categories and gap-filled daily volume from enriched articles."""
    counts, panels = _build_common_panels(articles, _TOPIC_METRICS)
    return stack_report_sections(
        panels
        | {"category": counts["category"], "day": fill_date_gaps(counts["date"])},
        "panel",
    )


def topic_choices(enriched: DataFrame) -> DataFrame:
    """Return the topic dashboard's filter options as ``(facet, item, position, preselected)``.

    All options except countries are preselected.
    """
    choices = facet_values(
        enriched.withColumn("country", F.col("country_for_ml")), _FACETS
    )
    return choices.withColumn("preselected", F.col("facet") != "country")


def focus_choices(df: DataFrame) -> DataFrame:
    """Return the focus dashboard's filter options and date range as ``(facet, item, position, preselected)``.

    The preselected options match the defaults of ``select_focus_articles``.
    """
    facets_df = prepare_for_dashboard(df, FOCUS_PROFILE).select(
        *_FACETS, day_of("published_at").alias("date")
    )
    facets_df = materialize(facets_df.distinct(), "facets")
    date_bounds = {"start_date": F.min("date"), "end_date": F.max("date")}
    date_range = facets_df.select(
        [bound.cast("string").alias(name) for name, bound in date_bounds.items()]
    )
    choices = facet_values(
        union_by_name(facets_df, date_range), [*_FACETS, *date_bounds]
    )
    is_default = F.col("item").isin(*FOCUS_COUNTRIES) | F.lit(
        filter_focus(facets_df).isEmpty()
    )
    return choices.withColumn("preselected", (F.col("facet") != "country") | is_default)


def _build_common_panels(
    articles: DataFrame, metrics: Mapping[str, str]
) -> tuple[_Tables, _Tables]:
    """Return the value counts for the date and each ``metrics`` column, and the panels shared by all dashboards."""
    counts = count_each(
        articles.withColumn("date", day_of("published_at")), [*metrics.values(), "date"]
    )
    return counts, {
        "kpi": kpis_from_counts(counts, metrics),
        "source": counts["source_system"],
    }


def _build_top_n_panels(counts: _Tables) -> _Tables:
    return {
        f"top_{name}": top_k_counts(counts[name], name)
        for name in ("domain", "country")
    }
