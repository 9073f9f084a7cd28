"""Test the accuracy of the model jobs on held-out articles and unseen texts."""

from datetime import datetime
from fractions import Fraction
from statistics import mean

import pytest
from newsloom.plans import models
from newsloom.plans.sql import expand_sql
from newsloom.schema import NEW_TEXTS_SCHEMA, STORED_ARTICLES_SCHEMA
from newsloom.sources.text_files import read_csv
from tests.support import rows, run_sql, store, to_sorted_tuples, values
from tests.test_sampling import check_split

PREDICTIONS_SCHEMA = (
    "article_id bigint, title string, actual_country string, predicted_country string"
)


def check_experiment(result: list[tuple], labelled: list[tuple]) -> float:
    """Validate ``(id, actual, split, predicted)`` rows against the ``labelled`` rows and return the test accuracy."""
    assert [record[:2] for record in result] == labelled
    check_split([record[:3] for record in result], Fraction(3, 10))
    train_labels = {actual for _, actual, split, _ in result if split == "train"}
    assert all(
        predicted in train_labels if split == "test" else predicted is None
        for *_, split, predicted in result
    )
    return mean(
        actual == predicted for _, actual, split, predicted in result if split == "test"
    )


@pytest.mark.parametrize(
    ("job", "target", "floor"),
    [
        (models.train_category_text_model, "category", 0.85),
        (models.train_country_text_model, "country_for_ml", 0.75),
    ],
)
def test_text_models_meet_minimum_accuracy(spark, data_dir, job, target, floor):
    labels_sql = f"""
        SELECT article_id, strip({target}) AS label FROM enriched
        WHERE strip(text) <> '' AND label NOT IN ('', 'Unknown', 'general')
        QUALIFY count(*) OVER (PARTITION BY label) >= 5
    """
    assert (
        check_experiment(
            rows(job(spark, data_dir)),
            to_sorted_tuples(run_sql(data_dir, expand_sql(labels_sql))),
        )
        >= floor
    )


def test_cap_limits_rows_per_class(spark, data_dir):
    capped = models.train_category_text_model(spark, data_dir, cap=20)
    assert {n for _, n in rows(capped.groupBy("actual").count())} == {20}


def test_score_new_texts_predicts_mentioned_country(spark, data_dir, tmp_path):
    scored = rows(models.score_new_texts(spark, data_dir, str(tmp_path)))
    assert [record[:2] for record in scored] == to_sorted_tuples(
        run_sql(data_dir, "SELECT text_id, text FROM new_texts")
    )
    countries = ["Pakistan", "India", "China", "Iran", "Israel", "Ukraine", "Russia"]
    mentions = [
        ([name for name in countries if name in (text or "")], prediction)
        for _, text, prediction in scored
    ]
    assert (
        mean(names == [prediction] for names, prediction in mentions if len(names) == 1)
        >= 0.9
    )
    assert read_csv(spark, f"{tmp_path}/predictions_csv").count() == len(scored)

    texts_only_dir = store(
        tmp_path / "later",
        "new_texts",
        NEW_TEXTS_SCHEMA,
        [dict(text_id=1, text="Talks in Iran")],
    )
    assert rows(
        models.score_new_texts(spark, texts_only_dir, models_dir=str(tmp_path)),
        "prediction",
    ) == [("Iran",)]


def test_hybrid_predict_prefers_rules_for_country_and_model_for_category(
    spark, data_dir
):
    matches_sql = """
        SELECT text_id, list(DISTINCT label) FILTER (rule_set = 'text_country'),
               list(DISTINCT label) FILTER (rule_set = 'category')
        FROM new_texts LEFT JOIN keyword_rules ON contains(lowered(text), keyword) GROUP BY text_id
    """
    agreements = []
    predictions = rows(models.hybrid_predict(spark, data_dir))
    for prediction, (expected_id, countries, categories) in zip(
        predictions,
        to_sorted_tuples(run_sql(data_dir, expand_sql(matches_sql))),
        strict=True,
    ):
        text_id, rule_country, country, country_source, category, category_source = (
            prediction
        )
        assert (text_id, country_source, category_source) == (
            expected_id,
            "rule" if countries else "model",
            "model",
        )
        assert rule_country in (countries or ["Unknown"])
        assert country == rule_country if countries else country is not None
        if categories and len(categories) == 1:
            agreements.append([category] == categories)
    assert mean(agreements) >= 0.9


def test_single_class_skips_training_and_falls_back_to_rules(spark, tmp_path):
    article = dict(title="war", country="Peru", published_at=datetime(2026, 1, 1))
    archive = [dict(article, article_id=article_id) for article_id in range(30)]
    store(tmp_path, "stored_articles", STORED_ARTICLES_SCHEMA, archive)
    data_dir = store(
        tmp_path,
        "new_texts",
        NEW_TEXTS_SCHEMA,
        [dict(text_id=1, text="A film from Kyiv"), dict(text_id=2)],
    )
    assert rows(models.train_country_model(spark, data_dir)) == []
    assert rows(models.evaluate_country_model(spark, data_dir)) == []
    assert rows(models.score_new_texts(spark, data_dir), "prediction") == [
        (None,),
        (None,),
    ]
    assert rows(models.hybrid_predict(spark, data_dir)) == [
        (1, "Ukraine", "Ukraine", "rule", "entertainment", "rule"),
        (2, "Unknown", None, "none", "general", "rule"),
    ]
