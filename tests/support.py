"""Helpers for building small test tables and comparing results."""

import csv
import io
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark, schema: str, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def store(data_dir: Path, name: str, schema: str, records) -> str:
    """Write ``records`` to ``<data_dir>/<name>.parquet`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_tree(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    records = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def rows(df: DataFrame, *columns) -> list[tuple]:
    return to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column) -> list:
    return [value for (value,) in rows(df, column)]


def apply_column_function(spark, function, inputs, data_type: str = "string") -> list:
    """Apply ``function`` to a column of ``inputs`` and return the results in input order."""
    result_df = table(spark, f"x {data_type}", [(value,) for value in inputs]).select(
        function("x")
    )
    return result_df.toArrow().column(0).to_pylist()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def reference_term_counts(text: str | None, stop_words=()) -> Counter:
    """Count unigrams and bigrams after stop word removal, as a naive reference implementation."""
    words = [
        word
        for word in re.findall(r"\w\w+", (text or "").lower())
        if word not in stop_words
    ]
    return Counter(
        words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    )
