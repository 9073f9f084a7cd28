import logging
from datetime import datetime

import pytest

from newsloom.operators import conform
from newsloom.schema import RAW_ARTICLES_SCHEMA
from tests.support import rows, table, values

DAY = "2026-01-05"
RAW_ROWS = [
    dict(
        ingest_seq=1,
        url="a",
        title="first",
        published_at="not a date",
        source_system="X",
    ),
    dict(
        ingest_seq=2,
        url="a",
        title="good but late",
        published_at=DAY,
        source_system="Y",
    ),
    dict(ingest_seq=3, url="b", title="None", published_at=DAY, source_system="X"),
    dict(ingest_seq=4, url=None, title="no url", published_at=DAY),
    dict(ingest_seq=5, url=None, title="no url again", published_at=DAY),
    dict(
        ingest_seq=6,
        url="",
        title=" ",
        published_at=DAY,
        author="nan",
        category="",
        country="",
        source_system="X",
    ),
    dict(
        ingest_seq=7,
        url=" a",
        title="padded",
        published_at=DAY,
        description=" None",
        source_system="Y",
    ),
]


@pytest.fixture
def arrived(spark):
    return table(spark, RAW_ARTICLES_SCHEMA, RAW_ROWS)


def test_conform_schema_adds_missing_and_drops_extra_columns(spark):
    conformed_df = conform.conform_schema(
        table(spark, "extra int, url string", [(1, "u")]), ["title", "url"]
    )
    assert (conformed_df.dtypes, rows(conformed_df)) == (
        [("title", "string"), ("url", "string")],
        [(None, "u")],
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (conform.FULL_PROFILE, ("", "No description", "d", "Unknown", "Unknown")),
        (conform.FOCUS_PROFILE, (None, "No description", " d ", "Unknown", "Unknown")),
        (conform.MODEL_PROFILE, ("", "Unknown", " d ", " ", "Unknown")),
    ],
)
def test_normalize_for_serving_applies_profile_and_is_idempotent(
    spark, profile, expected
):
    schema = "title string, domain string, country string, published_at string"
    normalized_df = conform.normalize_for_serving(
        table(spark, schema, [(None, " d ", " ", DAY)]), profile
    )
    actual = rows(
        normalized_df,
        "title",
        "description",
        "domain",
        "country",
        "source_system",
        "published_at",
    )
    assert actual == [(*expected, datetime(2026, 1, 5))]
    assert rows(conform.normalize_for_serving(normalized_df, profile)) == rows(
        normalized_df
    )


def test_topic_country_has_no_fallback_or_aliases(spark):
    countries_df = table(
        spark,
        "country string, topic_country string",
        [(" us", None), ("US", "us"), ("\t", " Iran ")],
    )
    assert values(conform.resolve_country(countries_df), "country") == [
        "Iran",
        "Unknown",
        "us",
    ]
    assert values(
        conform.resolve_country(countries_df.drop("topic_country")), "country"
    ) == ["US", "United States", "Unknown"]
    assert values(conform.resolve_country(spark.range(1)), "country") == ["Unknown"]
