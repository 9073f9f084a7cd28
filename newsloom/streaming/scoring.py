"""Predict categories for a stream of texts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.functions.keywords import Lexicon
from newsloom.operators.classifier import TextClassifier
from newsloom.operators.training import predict_category
from newsloom.sources.model_store import is_saved, load_model, save_model


def load_or_train(
    spark: SparkSession, path: str, train_fn: Callable[[], TextClassifier | None]
) -> TextClassifier | None:
    """Load the model at ``path``, training it only if none is saved so predictions are stable across restarts."""
    if not is_saved(spark, path):
        save_model(spark, train_fn(), path)
    return load_model(spark, path)


def score_texts(
    texts: DataFrame,
    model: TextClassifier | None,
    categories: Lexicon,
    path: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Append each text's predicted category to ``path``, falling back to keyword matching if there is no model.

    Scoring is stateless, and Spark's file sink commits every micro-batch exactly once.
    """
    predictions = predict_category(texts, model, categories).select(
        "text_id", "submitted_at", "category"
    )
    return predictions.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
