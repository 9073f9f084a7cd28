"""Unigram and bigram statistics for archived articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.terms import term_frequencies
from newsloom.functions.text import article_text
from newsloom.operators.tagging import with_category, with_model_text
from newsloom.operators.tfidf import (
    store_documents,
    term_statistics,
    tfidf,
    top_terms_by_group,
)
from newsloom.operators.training import TEXT_MODEL
from newsloom.operators.trending import find_rising_terms
from newsloom.sources.tables import (
    read_lexicons,
    read_stop_words,
    read_table_repartitioned,
)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams in titles and descriptions."""
    term_freqs = term_frequencies(article_text(), read_stop_words(spark, data_dir))
    return term_statistics(
        read_table_repartitioned(spark, data_dir, "stored_articles"), term_freqs
    ).select(
        "term",
        F.when(F.col("term").contains(" "), 2).otherwise(1).alias("n_words"),
        "occurrences",
        F.col("df").alias("n_articles"),
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per article, with the same vocabulary pruning as the text models."""
    articles = read_table_repartitioned(spark, data_dir, "stored_articles")
    stop_words = read_stop_words(spark, data_dir)
    documents = store_documents(
        articles, article_text(title_repeat=2), stop_words, ["article_id"]
    )
    return tfidf(documents, "article_id", TEXT_MODEL.vocabulary).drop("n_documents")


def rank_category_terms(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` TF-IDF terms per ``category`` from materialized, tokenized articles."""
    return top_terms_by_group(documents, "article_id", "category", k).withColumnRenamed(
        "n_documents", "n_articles"
    )


def top_ngrams_by_category(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unigrams and bigrams per keyword category, ranked by TF-IDF."""
    articles = with_model_text(
        read_table_repartitioned(spark, data_dir, "stored_articles")
    )
    tagged = with_category(articles, read_lexicons(spark, data_dir).category)
    documents = store_documents(
        tagged, "text", read_stop_words(spark, data_dir), ["article_id", "category"]
    )
    return rank_category_terms(documents, k)


def trending_terms(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find each week's trending terms: the unigrams and bigrams with the largest increase in article share."""
    return find_rising_terms(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_stop_words(spark, data_dir),
        k,
    )
