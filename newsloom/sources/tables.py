"""Read ``<name>.parquet`` tables from a data directory and write result tables."""

from dataclasses import fields
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession

from newsloom import lexicons, schema
from newsloom.functions.keywords import Lexicon, TaggingLexicons
from newsloom.jvm import has_data, get_scan_size_bytes
from newsloom.operators.shaping import collect_bounded
from newsloom.sources.dated import MONTH_COLUMN, filter_by_date_range

# Article tables are omitted because their schemas vary and jobs adapt to the available columns.
_SCHEMAS = {
    "newsapi_responses": schema.NEWSAPI_RESPONSES_SCHEMA,
    "worldnews_responses": schema.WORLDNEWS_RESPONSES_SCHEMA,
    "feed_files": schema.FEED_FILES_SCHEMA,
    "new_texts": schema.NEW_TEXTS_SCHEMA,
    "keyword_rules": schema.KEYWORD_RULES_SCHEMA,
    "stop_words": schema.STOP_WORDS_SCHEMA,
    "saved_views": schema.SAVED_VIEWS_SCHEMA,
}

# Article tables fall back to these stage outputs, so a pipeline's output directory can be used as a data directory.
_FALLBACK_TABLES = {"raw_articles": ["combined"], "stored_articles": ["cleaned"]}

# Keyword rules and stop words are capped because they are embedded in the query plan.
MAX_CONFIG_ROWS = 100_000

# The minimum compressed input per task, and the per-core size at which a scan already uses every core.
_MIN_BYTES_PER_TASK = 256 << 10
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 << 20


def _find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = [
        f"{data_dir}/{entry}"
        for entry in (f"{name}.parquet", *_FALLBACK_TABLES.get(name, ()))
    ]
    return next((path for path in candidates if has_data(spark, path)), None)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in the data directory."""
    return _find_table(spark, data_dir, name) is not None


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read a table, raising ``FileNotFoundError`` if it does not exist.

    ``start`` and ``end`` filter month-partitioned tables and enable partition pruning. They are ignored for other
    tables, so callers must still apply their own date filter.
    """
    path = _find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"No table at {data_dir}/{name}.parquet")
    table = (
        spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    ).parquet(path)
    return (
        filter_by_date_range(table, start, end)
        if MONTH_COLUMN in table.columns
        else table
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with enough parallelism for expensive per-row processing.

    Tables too small to yield one split per core are repartitioned by their first column, the ID. Large tables are not
    shuffled.
    """
    table = read_table(spark, data_dir, name)
    size_bytes = get_scan_size_bytes(table)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions < 2
        or size_bytes >= cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return table
    return table.repartition(num_partitions, table.columns[0])


def read_keyword_rules(spark: SparkSession, data_dir: str) -> list[Row]:
    """Return sorted ``(rule_id, rule_set, label, keyword)`` rows, using the built-in rules if the table is missing."""
    if has_table(spark, data_dir, "keyword_rules"):
        return sorted(
            collect_bounded(
                read_table(spark, data_dir, "keyword_rules"),
                MAX_CONFIG_ROWS,
                "keyword rules",
            )
        )
    rules = [
        (name, *rule)
        for name, labels in lexicons.RULE_SETS.items()
        for rule in Lexicon.of(labels).rules
    ]
    make_row = Row("rule_id", "rule_set", "label", "keyword")
    return [make_row(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)]


def read_lexicons(spark: SparkSession, data_dir: str) -> TaggingLexicons:
    """Read the keyword rules and build one lexicon per rule set."""
    rules = read_keyword_rules(spark, data_dir)

    def build_lexicon(rule_set: str) -> Lexicon:
        return Lexicon(
            tuple(
                (rule.label, rule.keyword)
                for rule in rules
                if rule.rule_set == rule_set
            )
        )

    return TaggingLexicons(
        *(build_lexicon(field.name) for field in fields(TaggingLexicons))
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words, using Spark's English list if the table is missing."""
    if not has_table(spark, data_dir, "stop_words"):
        return sorted(StopWordsRemover.loadDefaultStopWords("english"))
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_CONFIG_ROWS, "stop words"
    )
    return sorted(row.word for row in rows)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
