"""CSV and JSON I/O for users and external tools. Intermediate pipeline data uses Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.functions.csv_text import NULL_TOKENS
from newsloom.functions.json_text import to_json_record
from newsloom.functions.times import ISO_FORMAT
from newsloom.jvm import has_data
from newsloom.operators.conform import nullify_sentinels
from newsloom.schema import INGEST_SEQ_COLUMN

# Escape quotes by doubling them and treat backslashes as literals, as spreadsheets and pandas expect.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": ISO_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``, preserving whitespace. Nulls and empty strings become empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        lineSep="\n",
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a common header, treating only empty fields as null.

    A header that does not match ``schema`` is an error. Without a schema, all columns are read as strings.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, enforceSchema=False
    )


def read_articles_csv(
    spark: SparkSession, *candidates: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the first existing path in ``candidates``, converting common missing-value tokens to null.

    If ``ingest_seq`` is missing, it is derived from the file path and the record order within each file.
    """
    path = next(
        (candidate for candidate in candidates if has_data(spark, candidate)), None
    )
    if path is None:
        raise FileNotFoundError(
            f"None of these CSV tables exists: {', '.join(candidates)}"
        )
    table = read_csv(spark, path, schema)
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    if INGEST_SEQ_COLUMN not in table.columns:
        # Multiline CSV files are not splittable, so the ID follows record order within each file.
        ingest_seq = F.struct(
            F.col("_metadata.file_path"),
            F.monotonically_increasing_id().alias("record"),
        )
        table = table.withColumn(INGEST_SEQ_COLUMN, ingest_seq)
    return nullify_sentinels(table, string_columns, NULL_TOKENS)


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in a single ``record`` column."""
    return df.select(to_json_record(df.columns).alias("record"))


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite the JSON Lines table at ``path``."""
    to_json_records(df).write.mode("overwrite").text(path)
