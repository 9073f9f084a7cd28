"""Exact deduplication against a persistent index of text digests, using native Spark operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.rows import keep_selected_rows, text_key
from newsloom.sources.bucketed import BucketedTable
from newsloom.workspace import materialize, new_scratch_dir

_ENTRY_SCHEMA = "digest binary, keep_id bigint, keep_key bigint"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of ``text`` with ASCII whitespace removed. Null is treated as empty."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Maps the digest of every text seen so far to its canonical document. Supports one writer at a time.

    The index is bucketed and sorted by digest. Only a batch's digests are shuffled, then merge-joined with each bucket
    in place. Stored entries are immutable, so a partially written batch can safely be retried.
    """

    entries: BucketedTable

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at ``path``. Without a path, use a temporary table scoped to this run."""
        return cls(
            BucketedTable.open(
                spark,
                path or new_scratch_dir(spark, "digests"),
                _ENTRY_SCHEMA,
                "digest",
                buckets,
            )
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in a batch of ``(doc_id, text)`` and return the deduplication decision for each row.

        The output columns are ``(doc_id, keep_id, group_size, kept, text_sha256, text_key)``. An already indexed text
        keeps its canonical document. For a new text, the row with the most code points is kept, with ties broken by
        lowest id, nulls last. Among identical rows, only one is ``kept``. Null, empty and blank texts are treated as
        equal. ``group_size`` counts rows in this batch only. The operation is idempotent, and empty input gives empty
        output. Each text is held fully in task memory while it is hashed, regardless of length.
        """
        hashed = docs.select(
            F.col("doc_id").cast("bigint"),
            text_key(),
            text_digest("text").alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
        hashed = materialize(hashed, "digests")
        sort_key = F.struct(
            -F.col("n_chars"), F.isnull("doc_id"), "doc_id", "text_key", "row"
        )
        groups = hashed.groupBy("digest").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        groups = materialize(groups, "digest-groups")

        new_groups = groups.join(
            self.entries.read().hint("merge"), "digest", "left_anti"
        )
        self.entries.append(
            new_groups.selectExpr(
                "digest", "best.doc_id AS keep_id", "best.text_key AS keep_key"
            )
        )

        keep_row = "if(best.doc_id <=> keep_id AND best.text_key = keep_key, best.row, NULL) AS keep_row"
        indexed_groups = groups.join(self.entries.read().hint("merge"), "digest")
        canonical = materialize(
            indexed_groups.selectExpr("digest", "keep_id", "group_size", keep_row),
            "keepers",
        )
        decision_exprs = [
            "keep_id",
            "group_size",
            "row <=> keep_row AS kept",
            "lower(hex(digest)) AS text_sha256",
        ]
        return hashed.join(canonical, "digest").selectExpr(
            "doc_id", *decision_exprs, "text_key"
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path`` with one file per bucket, to compact small files or split oversized buckets."""
        compacted = DigestIndex.open(
            self.entries.spark, path, buckets or self.entries.buckets
        )
        compacted.entries.append(
            self.entries.read().join(compacted.entries.read(), "digest", "left_anti")
        )
        return compacted


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``DigestIndex.add`` marks as ``kept``."""
    return keep_selected_rows(
        docs, DigestIndex.open(docs.sparkSession, index_dir).add(docs).filter("kept")
    )
