"""Keyword-based country and topic tagging. Tagging is stateless, so it also works on streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, column, nested_literal
from newsloom.functions.keywords import Lexicon, TaggingLexicons, keyword_hits
from newsloom.functions.text import article_text, is_blank
from newsloom.functions.times import week_end
from newsloom.operators.conform import (
    MODEL_PROFILE,
    drop_invalid_dates,
    normalize_for_serving,
)
from newsloom.operators.counting import value_counts_with_nulls
from newsloom.operators.shaping import with_columns_no_pushdown
from newsloom.schema import GENERAL, OTHER, UNKNOWN


def country_first_match(text: ColumnOrName, lexicon: Lexicon) -> Column:
    """Return the country of the first rule that matches ``text``, defaulting to ``Other``."""
    return lexicon.first_match(text, OTHER)


def category_by_score(text: ColumnOrName, lexicon: Lexicon) -> Column:
    """Return the ``label`` and ``score`` of the category with the most keyword matches, or ``general`` and 0."""
    return lexicon.best_match(text, GENERAL)


def country_by_score(text: ColumnOrName, lexicon: Lexicon) -> Column:
    """Return the ``label`` and ``score`` of the country with the most keyword matches, or ``Unknown`` and 0."""
    return lexicon.best_match(text, UNKNOWN)


def coalesce_country(inferred: ColumnOrName, feed_country: ColumnOrName) -> Column:
    """Return the inferred country if known, falling back to the feed's country and then ``Unknown``."""
    return F.coalesce(
        F.when(column(inferred) != UNKNOWN, column(inferred)),
        feed_country,
        F.lit(UNKNOWN),
    )


def with_model_text(df: DataFrame) -> DataFrame:
    """Fill missing values, drop undated articles, and add ``text`` (title twice plus description) and ``has_text``."""
    dated = drop_invalid_dates(normalize_for_serving(df, MODEL_PROFILE))
    return dated.withColumn("text", article_text(title_repeat=2)).withColumn(
        "has_text", ~is_blank("text")
    )


def with_category(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the feed's ``category`` with the one inferred from the title and description."""
    return with_columns_no_pushdown(
        df, category=category_by_score(article_text(), lexicon)["label"]
    )


def with_countries(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``inferred_country``, derived from ``text``, and ``country_for_ml``, the effective country."""
    inferred = with_columns_no_pushdown(
        df, inferred_country=country_by_score("text", lexicon)["label"]
    )
    return inferred.withColumn(
        "country_for_ml", coalesce_country("inferred_country", "country")
    )


def enrich_articles(df: DataFrame, lexicons: TaggingLexicons) -> DataFrame:
    """Drop undated articles and add the model text, keyword category and country columns."""
    return (
        with_model_text(df)
        .transform(with_category, lexicons.category)
        .transform(with_countries, lexicons.text_country)
    )


def count_weekly_rule_matches(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Count matching articles as ``n`` per ``(rule_id, rule_set, label, keyword)`` rule and week, omitting zero counts.

    A keyword shared by several rules is searched for and counted only once.
    """
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule in rules:
        rules_by_keyword.setdefault(rule.keyword, []).append(rule.asDict())
    matches = drop_invalid_dates(df).select(
        week_end("published_at").alias("week_end"),
        F.explode(keyword_hits(article_text(), rules_by_keyword)).alias("keyword"),
    )
    rule_lookup = nested_literal(
        rules_by_keyword,
        "map<string, array<struct<rule_id: bigint, rule_set: string, label: string>>>",
    )
    counts = value_counts_with_nulls(matches, "keyword", "week_end")
    return counts.select(
        F.inline(rule_lookup[F.col("keyword")]), "keyword", "week_end", "n"
    )
