"""Weekly content trends: rising terms and article counts by outlet and topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.keywords import Lexicon, keyword_hits
from newsloom.functions.terms import ngram_terms
from newsloom.functions.text import article_text
from newsloom.functions.times import week_end
from newsloom.operators.conform import drop_invalid_dates
from newsloom.operators.counting import value_counts_with_nulls
from newsloom.operators.ranking import top_rows
from newsloom.operators.shaping import (
    broadcast_if_small,
    materialize_aggregate,
    union_by_name,
)
from newsloom.operators.tagging import category_by_score
from newsloom.workspace import materialize

PATTERN_SECTIONS = ("source", "category", "keyword")
# A term is rare in a week if it occurs in at most 1 in RARE_ONE_IN articles, or in at most RARE_TERM_THRESHOLD
# articles. These thresholds affect performance only, never the result.
RARE_ONE_IN = 1000
RARE_TERM_THRESHOLD = 2


def find_rising_terms(
    df: DataFrame, stop_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each week's top ``k`` terms by increase in article share since the previous non-empty week.

    Shares are compared as exact fractions, with ties broken by term in ascending order. Undated articles are ignored.
    All terms are candidates, but a term's increase is bounded by its share. Common terms are therefore ranked first,
    and rare terms are reshuffled only for weeks in which they could still reach the top ``k``.
    """
    dated = _with_week(df)
    week_window = Window.orderBy("week_end")
    weeks = (
        dated.groupBy("week_end")
        .agg(F.count("*").alias("n_articles"))
        .withColumns(
            {
                "week_before": F.lag("week_end").over(week_window),
                "n_articles_before": F.lag("n_articles").over(week_window),
            }
        )
    )
    rare_threshold = F.greatest(
        F.floor(F.col("n_articles") / RARE_ONE_IN), F.lit(RARE_TERM_THRESHOLD)
    )
    weeks = materialize_aggregate(
        weeks.dropna().withColumn("rare_up_to", rare_threshold)
    )
    terms = dated.select(
        "week_end",
        F.explode(F.array_distinct(ngram_terms(article_text(), stop_words))).alias(
            "term"
        ),
    )
    counts = materialize(
        value_counts_with_nulls(terms, "week_end", "term"), "term-counts"
    )

    common_terms = (
        counts.join(broadcast_if_small(weeks), "week_end")
        .filter("n > rare_up_to")
        .select("term")
        .distinct()
    )
    top_common = materialize_aggregate(
        _get_top_gains(
            counts.join(broadcast_if_small(common_terms), "term", "left_semi"), weeks, k
        )
    )

    exceeds_rare_bound = F.col("gain") > _multiply_as_decimal(
        "rare_up_to", "n_articles_before"
    )
    resolved_weeks = top_common.filter(
        (F.col("position") == k) & exceeds_rare_bound
    ).select("week_end")
    unresolved_weeks = weeks.join(resolved_weeks, "week_end", "left_anti")
    required_weeks = unresolved_weeks.select(
        F.explode(F.array("week_end", "week_before")).alias("week_end")
    )
    reranked = _get_top_gains(
        counts.join(broadcast_if_small(required_weeks), "week_end", "left_semi"),
        unresolved_weeks,
        k,
    )

    share_delta = F.col("n") / F.col("n_articles") - F.col("n_before") / F.col(
        "n_articles_before"
    )
    return union_by_name(
        top_common.join(resolved_weeks, "week_end", "left_semi"), reranked
    ).select(
        "week_end",
        "position",
        "term",
        "n",
        "n_articles",
        "n_before",
        "n_articles_before",
        share_delta.alias("rise"),
    )


def _get_top_gains(counts: DataFrame, weeks: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` terms in ``counts`` with the highest positive ``gain`` for each week in ``weeks``.

    Each term's window partition has at most one row per week, and each task keeps only its top ``k`` rows per week.
    """
    prev_row = F.lag(F.struct("week_end", "n")).over(
        Window.partitionBy("term").orderBy("week_end")
    )
    n_before = F.when(
        F.col("last_seen.week_end") == F.col("week_before"), F.col("last_seen.n")
    ).otherwise(0)
    with_prev = counts.withColumn("last_seen", prev_row).join(
        broadcast_if_small(weeks), "week_end"
    )
    # Share increases within a week have the same denominator, so compare only the numerators.
    gain = _multiply_as_decimal("n", "n_articles_before") - _multiply_as_decimal(
        "n_before", "n_articles"
    )
    gains = (
        with_prev.withColumn("n_before", n_before)
        .withColumn("gain", gain)
        .drop("last_seen")
    )
    return top_rows(gains.filter("gain > 0"), [F.desc("gain"), "term"], k, ["week_end"])


def _multiply_as_decimal(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(18)") * F.col(right).cast("decimal(18)")


def count_weekly_patterns(df: DataFrame, categories: Lexicon) -> DataFrame:
    """Count weekly articles by outlet, keyword category and keyword in one pass as ``(section, item, week_end, n)``."""

    def make_entry(section: str, item: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), item.alias("item"))

    source, category, keyword = PATTERN_SECTIONS
    label = category_by_score(article_text(), categories)["label"]
    matches = keyword_hits(article_text(), [word for _, word in categories.rules])
    entries = F.concat(
        F.array(make_entry(source, F.col("source_name")), make_entry(category, label)),
        F.transform(matches, lambda match: make_entry(keyword, match)),
    )
    return value_counts_with_nulls(
        _with_week(df).select("week_end", F.inline(entries)),
        "section",
        "item",
        "week_end",
    )


def _with_week(df: DataFrame) -> DataFrame:
    return drop_invalid_dates(df).withColumn("week_end", week_end("published_at"))
