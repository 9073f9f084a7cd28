import json
from datetime import datetime

import pytest

from newsloom.operators.dedup import dedup_by_url
from newsloom.sources.text_files import (
    read_articles_csv,
    read_csv,
    to_json_records,
    write_csv,
)
from tests.support import parse_csv_records, rows, table, values, write_tree

# Synthetic values that exercise edge cases in CSV writing and parsing.
EDGE_CASE_VALUES = [
    "a\r\nb",
    "\r",
    "\n",
    " ",
    "a\\",
    '\\"',
    '""',
    "#x",
    " N/A",
    "a,b\\",
    "\t雪\t",
    "x" * 100_000,
    "a,\0",
]
EDGE_CASE_VALUES += ["N/A", "None"]


def test_csv_round_trips_in_spark_and_python(spark, tmp_path):
    schema = "id bigint, text string, at timestamp_ntz"
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    records = [(i, text, timestamp) for i, text in enumerate(EDGE_CASE_VALUES)]
    write_csv(table(spark, schema, [(99, "replaced", None)]), str(tmp_path))
    write_csv(
        table(spark, schema, [*records, (20, "", None), (21, None, None)]),
        str(tmp_path),
    )
    assert rows(read_csv(spark, str(tmp_path), schema)) == [
        *records,
        (20, None, None),
        (21, None, None),
    ]
    parsed_files = [
        parse_csv_records(path.read_bytes().decode())
        for path in sorted(tmp_path.glob("part-*"))
    ]
    assert {tuple(file_rows[0]) for file_rows in parsed_files} == {("id", "text", "at")}
    assert [record[1] for file_rows in parsed_files for record in file_rows[1:]] == [
        *EDGE_CASE_VALUES,
        "",
        "",
    ]


def test_reads_first_existing_csv_parsing_null_tokens_and_preserving_order(
    spark, tmp_path
):
    files = {
        "b.csv": 'url,title\r\nu,first\r\nu,second\r\nv,"N/A"\r\nw, nan\r\n',
        "c.csv": "url\nx\n",
    }
    root = write_tree(tmp_path, files)
    articles = read_articles_csv(
        spark, f"{root}/a.csv", f"{root}/b.csv", f"{root}/c.csv"
    )
    assert rows(dedup_by_url(articles), "url", "title") == [
        ("u", "first"),
        ("v", None),
        ("w", " nan"),
    ]
    with pytest.raises(FileNotFoundError):
        read_articles_csv(spark, f"{root}/a.csv")


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    root = write_tree(tmp_path, {"a.csv": "url,title\nu,t\n"})
    with pytest.raises(Exception, match="header"):
        read_csv(spark, root, "title string, url string").collect()


def test_json_records_preserve_nulls_and_microseconds(spark):
    articles = table(
        spark,
        "id bigint, title string, at timestamp_ntz",
        [(1, None, datetime(2026, 1, 5, 0, 0, 0, 1))],
    )
    [record] = values(to_json_records(articles), "record")
    assert json.loads(record) == {
        "id": 1,
        "title": None,
        "at": "2026-01-05T00:00:00.000001",
    }
