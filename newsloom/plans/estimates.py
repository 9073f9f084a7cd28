"""Approximate overview metrics for feeds too large to justify the shuffle cost of exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.terms import ngram_terms
from newsloom.functions.text import article_text
from newsloom.functions.times import week_end
from newsloom.operators.conform import drop_invalid_dates, drop_missing
from newsloom.operators.sketches import approx_distinct_by_period, find_heavy_hitters
from newsloom.sources.tables import (
    read_stop_words,
    read_table,
    read_table_repartitioned,
)

# Counters per sketch, sized for the default min_share values.
TRACKED_DOMAINS = 12_000
TRACKED_TERMS = 98_000


def approx_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL, domain and outlet counts in the raw articles, per week and overall."""
    dated = drop_invalid_dates(read_table(spark, data_dir, "raw_articles"))
    distinct_cols = {"n_urls": "url", "n_domains": "domain", "n_outlets": "source_name"}
    return approx_distinct_by_period(
        dated.withColumn("period", week_end("published_at")), "period", distinct_cols
    )


def approx_top_domains(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find frequent domains in long-tailed data, with count error at most ``min_share / 10`` of the total."""
    articles = drop_missing(read_table(spark, data_dir, "raw_articles"), ["domain"])
    frequent = find_heavy_hitters(
        articles, F.array("domain"), min_share, min_share / 10, TRACKED_DOMAINS
    )
    return frequent.toDF("domain", "n", "n_total")


def approx_frequent_ngrams(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find unigrams and bigrams common to many articles, with count error at most ``min_share / 10`` of the total."""
    terms = F.array_distinct(
        ngram_terms(article_text(), read_stop_words(spark, data_dir))
    )
    articles = read_table_repartitioned(spark, data_dir, "stored_articles")
    frequent = find_heavy_hitters(
        articles, terms, min_share, min_share / 10, TRACKED_TERMS
    )
    return frequent.toDF("term", "n_articles", "n_total")
