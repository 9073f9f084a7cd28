"""The article serving table, registered in the SQL catalog, with unique URLs and monotonically increasing IDs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.jvm import has_data, qualify_path
from newsloom.operators.conform import conform_schema
from newsloom.operators.merging import get_new_articles, filter_new_urls
from newsloom.schema import INGEST_SEQ_COLUMN
from newsloom.sources.tables import read_table

SERVING_SCHEMA = """
    article_id bigint, source_name string, author string, title string, description string,
    url string, published_at timestamp_ntz, content string, category string, fetched_at timestamp_ntz
"""


class StoreCorruptedError(RuntimeError):
    """Raised when the serving table fails an integrity check."""


@dataclass(frozen=True)
class ArticleStore:
    """An append-only serving table registered as ``name``. Concurrent writers are not supported."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str) -> "ArticleStore":
        """Register the table at ``path`` as ``name``, creating it if it does not exist."""
        schema = StructType.fromDDL(SERVING_SCHEMA)
        if not has_data(spark, path):
            spark.range(0).select().to(schema).write.mode("append").parquet(path)
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, qualify_path(spark, path), "parquet", schema
            )
        spark.catalog.refreshTable(name)
        return cls(spark, name)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def copy_in(self, articles: DataFrame) -> None:
        """Insert archived ``articles`` with new URLs, preserving their IDs."""
        self._insert(filter_new_urls(articles, self.read()))

    def load(self, raw_articles: DataFrame) -> None:
        """Insert the first row of ``raw_articles`` for each new URL.

        New IDs are the row's ``ingest_seq``, offset to exceed the highest existing ID. This leaves gaps, but
        preserves ingestion order, avoids a global sort and is deterministic across task retries.
        """
        existing = self.read()
        columns = [name for name in existing.columns if name != "article_id"]
        incoming = conform_schema(
            raw_articles.filter(F.col("url").isNotNull()), [INGEST_SEQ_COLUMN, *columns]
        )
        max_id = existing.agg(F.coalesce(F.max("article_id"), F.lit(0))).scalar()
        new_id = (
            max_id
            + 1
            + (
                F.col(INGEST_SEQ_COLUMN)
                - incoming.agg(F.min(INGEST_SEQ_COLUMN)).scalar()
            )
        )
        self._insert(
            get_new_articles(incoming, existing).withColumn("article_id", new_id)
        )

    def verify(self, *source_dfs: DataFrame) -> int:
        """Check that the schema matches, IDs and URLs are non-null and unique, and no ``source_dfs`` URL is missing.

        Returns the row count.
        """
        table = self.read()
        if (
            table.schema.simpleString()
            != StructType.fromDDL(SERVING_SCHEMA).simpleString()
        ):
            raise StoreCorruptedError(
                f"{self.name} has the schema {table.schema.simpleString()}"
            )
        expected_urls = table.select("url")
        for source_df in source_dfs:
            expected_urls = expected_urls.union(source_df.select("url"))
        counts = (
            table.agg(
                F.count("*").alias("rows"),
                F.count_distinct("article_id").alias("ids"),
                F.count_distinct("url").alias("urls"),
            )
            .withColumn("expected", expected_urls.agg(F.count_distinct("url")).scalar())
            .first()
        )
        if len(set(counts)) > 1:
            raise StoreCorruptedError(
                f"The counts of {self.name} differ: {counts.asDict()}"
            )
        return counts.rows

    def _insert(self, df: DataFrame) -> None:
        conform_schema(df, self.read().columns).write.insertInto(self.name)


def register_articles_table(
    spark: SparkSession, data_dir: str, name: str = "articles"
) -> str:
    """Register the archive in ``data_dir`` as a temporary view and return the view name."""
    read_table(spark, data_dir, "stored_articles").createOrReplaceTempView(name)
    return name
