"""Prepare training data for the classifiers and evaluate the keyword rule baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import evaluation, labelling, sampling
from newsloom.operators.tagging import country_first_match, enrich_articles
from newsloom.sources.tables import read_lexicons, read_table, read_table_repartitioned


def _read_labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.country_labelled_titles(
        read_table(spark, data_dir, "stored_articles")
    )


def labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select training articles for the country model, excluding noisy labels and rare classes."""
    return labelling.keep_frequent_classes(
        _read_labelled_titles(spark, data_dir).select("article_id", "title", "label")
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each country class so that rare and frequent classes contribute equally to training."""
    return labelling.with_balanced_weights(
        labelling.frequent_classes(_read_labelled_titles(spark, data_dir))
    )


def cap_per_class(
    spark: SparkSession, data_dir: str, *, cap: int = 200, seed: int = 42
) -> DataFrame:
    """Balance training data by sampling at most ``cap`` articles per country."""
    sample = sampling.cap_per_class(
        labelled_titles(spark, data_dir), "article_id", cap=cap, seed=seed
    )
    return sample.select("label", "slot", "article_id", "class_size")


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Split the labelled articles into training and test sets, preserving class proportions."""
    labelled = labelled_titles(spark, data_dir).select("article_id", "label")
    return sampling.stratified_split(
        labelled, "article_id", test_share=test_share, seed=seed
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive has enough labelled text to train each of the category and country models."""
    enriched = enrich_articles(
        read_table_repartitioned(spark, data_dir, "stored_articles"),
        read_lexicons(spark, data_dir),
    )
    return labelling.training_readiness(enriched, ["category", "country_for_ml"])


def _count_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    predicted = country_first_match(
        "title", read_lexicons(spark, data_dir).feed_country
    )
    predictions = _read_labelled_titles(spark, data_dir).select(
        F.col("label").alias("actual"), predicted.alias("predicted")
    )
    return evaluation.outcome_counts(predictions)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately the keyword rule predicts an article's stored country from its title."""
    return evaluation.model_metrics(_count_rule_outcomes(spark, data_dir))


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keyword rule's precision, recall and F1 per country, with their averages."""
    return evaluation.classification_report(_count_rule_outcomes(spark, data_dir))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the keyword rule's country predictions."""
    return evaluation.confusion_matrix(_count_rule_outcomes(spark, data_dir))
