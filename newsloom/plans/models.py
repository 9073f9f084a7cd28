"""Train, evaluate and apply the text classifiers. ``max_fit_rows`` limits the labelled rows used to fit a model."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.keywords import TaggingLexicons
from newsloom.operators import training
from newsloom.operators.classifier import ModelSettings, TextClassifier
from newsloom.operators.counting import preview
from newsloom.operators.labelling import rule_labelled_texts
from newsloom.operators.tagging import (
    enrich_articles,
    with_category,
    with_countries,
    with_model_text,
)
from newsloom.operators.tfidf import store_documents
from newsloom.sources.model_store import (
    load_evaluation,
    load_model,
    name_labels,
    save_model,
    store_evaluation,
)
from newsloom.sources.tables import (
    read_lexicons,
    read_stop_words,
    read_table_repartitioned,
    write_table,
)
from newsloom.sources.text_files import write_csv
from newsloom.workspace import new_shared_path, run_concurrently

TEXT_TARGETS = ("country_for_ml", "category")
MAX_FIT_ROWS = ModelSettings.max_fit_rows
_TITLE_PREDICTIONS_SCHEMA = (
    "article_id bigint, title string, actual_country string, predicted_country string"
)


def _run_title_experiment(
    spark: SparkSession, data_dir: str, max_fit_rows: int
) -> training.Experiment:
    articles = read_table_repartitioned(spark, data_dir, "stored_articles")
    settings = replace(training.TITLE_MODEL, max_fit_rows=max_fit_rows)
    return training.train_country_model(
        articles, "article_id", read_stop_words(spark, data_dir), settings
    )


def run_text_experiment(
    spark: SparkSession,
    data_dir: str,
    target: str,
    cap: int | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> training.Experiment:
    """Train a model for one of ``TEXT_TARGETS`` on the archive, applying only the tagging rules for that target."""
    texts = with_model_text(
        read_table_repartitioned(spark, data_dir, "stored_articles")
    )
    lexicons = read_lexicons(spark, data_dir)
    tagged = (
        with_category(texts, lexicons.category)
        if target == "category"
        else with_countries(texts, lexicons.text_country)
    )
    stop_words = read_stop_words(spark, data_dir)
    labelled = rule_labelled_texts(tagged, target)
    documents = store_documents(
        labelled, "text", stop_words, ["article_id", "has_text", target]
    )
    settings = replace(training.TEXT_MODEL, max_fit_rows=max_fit_rows)
    return training.train_text_model(
        documents, "article_id", target, stop_words, cap, settings
    )


def train_country_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train a country classifier on titles, score a 30% holdout set, and save the model and its evaluation."""
    experiment = _run_title_experiment(spark, data_dir, max_fit_rows)
    store_evaluation(
        experiment,
        f"{out_dir or new_shared_path(spark, 'models')}/title_country",
        "country",
    )
    return name_labels(experiment.all_rows(), "country")


def evaluate_country_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Save the title model's evaluation, then reload the report and 20 test predictions as a dashboard would."""
    model_dir = f"{out_dir or new_shared_path(spark, 'models')}/title_country"
    store_evaluation(
        _run_title_experiment(spark, data_dir, max_fit_rows), model_dir, "country"
    )
    evaluation = load_evaluation(spark, model_dir, _TITLE_PREDICTIONS_SCHEMA)
    write_csv(
        preview(evaluation.test_predictions, 20, "article_id"), f"{model_dir}/preview"
    )
    return evaluation.report


def _train_text_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    target: str,
    cap: int | None,
    max_fit_rows: int,
) -> DataFrame:
    experiment = run_text_experiment(spark, data_dir, target, cap, max_fit_rows)
    store_evaluation(
        experiment, f"{out_dir or new_shared_path(spark, 'models')}/text_{target}"
    )
    return experiment.all_rows()


def train_category_text_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cap: int | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train a text classifier for keyword category and evaluate on a 30% holdout; ``cap`` limits rows per class."""
    return _train_text_model(spark, data_dir, out_dir, "category", cap, max_fit_rows)


def train_country_text_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cap: int | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train a text classifier for effective country and evaluate on a 30% holdout; ``cap`` limits rows per class."""
    return _train_text_model(
        spark, data_dir, out_dir, "country_for_ml", cap, max_fit_rows
    )


def score_new_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Predict a country for every submitted text with the saved title model.

    ``models_dir`` is the output directory of a previous training run. If omitted, the model is trained and saved first.
    """
    out_dir = out_dir or new_shared_path(spark, "scores")
    model_path = f"{models_dir or out_dir}/title_country/model"
    if models_dir is None:
        save_model(
            spark,
            _run_title_experiment(spark, data_dir, max_fit_rows).model,
            model_path,
        )
    texts = read_table_repartitioned(spark, data_dir, "new_texts").select(
        "text_id", "text"
    )
    scored = write_table(
        training.predict_labels(texts, load_model(spark, model_path)),
        f"{out_dir}/predictions",
    )
    write_csv(scored, f"{out_dir}/predictions_csv")
    return scored


def _train_text_models(
    spark: SparkSession, data_dir: str, lexicons: TaggingLexicons, max_fit_rows: int
) -> list[TextClassifier | None]:
    """Train models for both ``TEXT_TARGETS``, sharing a single tagging and tokenization pass."""
    stop_words = read_stop_words(spark, data_dir)
    enriched = enrich_articles(
        read_table_repartitioned(spark, data_dir, "stored_articles"), lexicons
    )
    documents = store_documents(
        enriched, "text", stop_words, ["article_id", "has_text", *TEXT_TARGETS]
    )
    settings = replace(training.TEXT_MODEL, max_fit_rows=max_fit_rows)
    train = partial(
        training.train_text_model,
        documents,
        "article_id",
        stop_words=stop_words,
        settings=settings,
    )
    return [
        experiment.model
        for experiment in run_concurrently(
            spark, *[partial(train, target) for target in TEXT_TARGETS]
        )
    ]


def hybrid_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Predict each submitted text's country (preferring the keyword rule) and category (preferring the model).

    ``models_dir`` is the output directory of a previous run of both text models. If omitted, they are trained first.
    """
    lexicons = read_lexicons(spark, data_dir)
    if models_dir is None:
        country_model, category_model = _train_text_models(
            spark, data_dir, lexicons, max_fit_rows
        )
    else:
        country_model, category_model = (
            load_model(spark, f"{models_dir}/text_{target}/model")
            for target in TEXT_TARGETS
        )
    predictions = training.hybrid_predict(
        read_table_repartitioned(spark, data_dir, "new_texts"),
        country_model,
        category_model,
        lexicons,
    )
    return predictions.select(
        "text_id", "rule_country", "country", "country_by", "category", "category_by"
    )
