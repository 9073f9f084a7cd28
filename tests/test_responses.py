"""Test API response parsing. All response bodies, including the malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from newsloom.functions.json_text import parse_json_object
from newsloom.schema import NEWSAPI_RESPONSES_SCHEMA, WORLDNEWS_RESPONSES_SCHEMA
from tests.support import apply_column_function, rows, table


def response(batch_id, request_seq, *entries, status=200, body=None):
    title = f"from {request_seq}"
    articles = [
        {"url": entry, "title": title} if isinstance(entry, str) else entry
        for entry in entries
    ]
    fetched_at = datetime(2026, 1, batch_id, request_seq)
    return (
        batch_id,
        request_seq,
        "any",
        status,
        fetched_at,
        body or json.dumps({"articles": articles}),
    )


POLLS = [
    *[response(1, 0, "a", "a", {"title": "no url"}, None)] * 3,
    response(1, 1, "a", "unused"),
    response(2, 0),
    response(2, 1, "unused"),
    response(3, 0, "unused", status=503),
    response(3, 2, "b", "c"),
    response(3, 1, "c"),
    response(3, 3, body='{"articles": [{"url": "cut off"}'),
    response(4, 0, status=None),
    response(5, 4, "a"),
]


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": "x", "more": [1, {}]}\n', '{"a": null}']
    non_objects = [None, "", "null", "[]", "[{}]", '"a"', "<html>"]
    malformed = [
        '{"a": "x"',
        "{} x",
        "{}{}",
        "{}}",
        "{'a': 1}",
        '{"b": NaN}',
        '{"a": "x",}',
    ]
    texts = valid + non_objects + malformed
    parsed = apply_column_function(
        spark, lambda text: parse_json_object(text, "a: string"), texts
    )
    assert [text for text, result in zip(texts, parsed) if result is not None] == valid
