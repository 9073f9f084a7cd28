"""Bottom-k document sketches: the ``k`` smallest word shingle hashes, stored as a sorted array.

The smallest hashes of a union are among the smallest of its parts, so sketches merge losslessly and the merged sketch
is a uniform sample of the union. Everything except the hashing is a native Spark expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, column, let
from newsloom.llm.shingles import SHINGLE_WORDS, shingle_sets
from newsloom.llm.words import as_lists, apply_text_udf

_HASH_RANGE = float(1 << 63)


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches of ``k`` hashes of ``width``-word shingles.

    Estimates are exact for fewer than ``k`` shingles, and have an error of about ``1 / sqrt(k)`` otherwise. Null or
    blank text yields an empty sketch, and text with fewer than ``width`` words yields a single hash. A null sketch
    yields null estimates.
    """

    k: int = 64
    width: int = SHINGLE_WORDS

    def sketch(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Compute the sketch of a full text, ignoring ASCII case and the type and amount of whitespace."""

        def compute_bottom_k(texts):
            return as_lists(
                [hashes[: self.k] for hashes in shingle_sets(texts, self.width)]
            )

        return apply_text_udf(spark, compute_bottom_k, "array<bigint>", text)

    def merge(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """Return the sketch of the union. Chunks overlapping by ``width - 1`` words merge to the full text's sketch."""
        return F.slice(F.sort_array(F.array_union(a, b)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in ``sketch_col`` for each group of ``keys``, including null keys.

        Hashes are deduplicated, and each task keeps only its ``k`` smallest per group, before the shuffle by group.
        """
        hashes = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= self.k)
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged.select("key.*", F.col("merged").alias(sketch_col))

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = (self.k - 1) * _HASH_RANGE / (F.get(sketch, self.k - 1) + 1.0)
        return F.coalesce(estimate, F.array_size(sketch).cast("double"))

    def resemblance(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        sample_size = F.least(F.array_size(F.array_union(a, b)), F.lit(self.k))
        intersection_size = F.array_size(
            F.array_intersect(F.array_intersect(a, b), self.merge(a, b))
        )
        return F.when(sample_size == 0, 1.0).otherwise(intersection_size / sample_size)

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of ``query`` shingles that occur in ``reference``. Returns 1 if ``query`` is empty.

        If ``reference`` has ``k`` hashes, only hashes up to its maximum are comparable. The result is null if
        ``query`` has none in that range, which becomes likely once the reference text is about ``k`` times as large.
        """
        max_hash = F.get(reference, self.k - 1)
        comparable = let(
            max_hash,
            lambda limit: F.filter(
                column(query), lambda h: limit.isNull() | (h <= limit)
            ),
        )
        ratio = F.try_divide(
            F.array_size(F.array_intersect(query, reference)), F.array_size(comparable)
        )
        return F.when(F.array_size(query) == 0, 1.0).otherwise(ratio)


def sketch_to_text(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_text(fingerprint: ColumnOrName) -> Column:
    """Parse a sketch serialized by ``sketch_to_text``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text``, its serialized ``fingerprint``, and the estimated ``n_shingles``.

    Rows are processed independently, and empty input gives empty output.
    """
    sketched = docs.withColumn("sketch", sketcher.sketch(docs.sparkSession, "text"))
    derived_cols = {
        "fingerprint": sketch_to_text("sketch"),
        "n_shingles": sketcher.distinct_count("sketch"),
    }
    return sketched.withColumns(derived_cols)


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    sketcher: BottomKSketcher = BottomKSketcher(),
) -> DataFrame:
    """Apply ``fingerprint_documents`` and compare ``text`` with each text column ``x`` in ``version_cols``.

    Adds ``x_sketch``, ``x_fingerprint``, ``near_x`` (Jaccard similarity) and ``within_x`` (containment of ``text``).
    """
    sketch_cols = {
        f"{name}_sketch": sketcher.sketch(docs.sparkSession, name)
        for name in version_cols
    }
    comparison_cols = {}
    for name, sketch_col in zip(version_cols, sketch_cols):
        comparison_cols[f"{name}_fingerprint"] = sketch_to_text(sketch_col)
        comparison_cols[f"near_{name}"] = sketcher.resemblance("sketch", sketch_col)
        comparison_cols[f"within_{name}"] = sketcher.containment("sketch", sketch_col)
    return fingerprint_documents(docs.withColumns(sketch_cols), sketcher).withColumns(
        comparison_cols
    )
