"""Select and label articles for classifier training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName
from newsloom.functions.text import strip
from newsloom.operators.shaping import (
    broadcast_if_small,
    materialize_aggregate,
    add_pushdown_barrier,
)
from newsloom.schema import GENERAL, OTHER, UNKNOWN

# Uninformative labels, excluded from the title model and the text models respectively.
NOISY_FEED_LABELS = (UNKNOWN, OTHER)
NOISY_RULE_LABELS = (UNKNOWN, GENERAL)

MIN_CLASS_SIZE = 5
MIN_CLASSES = 2
MIN_TEXT_ROWS = 20


def filter_labelled(
    df: DataFrame, label_col: ColumnOrName, excluded: Sequence[str]
) -> DataFrame:
    """Add the stripped ``label_col`` as ``label`` and drop rows whose label is blank or in ``excluded``."""
    return df.withColumn("label", strip(label_col)).filter(
        ~F.col("label").isin("", *excluded)
    )


def country_labelled_titles(articles: DataFrame) -> DataFrame:
    """Return articles with a title and a known country, using the country as ``label``."""
    return filter_labelled(
        articles.filter(F.col("title").isNotNull()), "country", NOISY_FEED_LABELS
    )


def rule_labelled_texts(enriched: DataFrame, target: ColumnOrName) -> DataFrame:
    """Return enriched articles with text and an informative ``target``, using the target as ``label``."""
    return filter_labelled(enriched.filter("has_text"), target, NOISY_RULE_LABELS)


def class_sizes(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per class and return ``(keys, label, class_size)``."""
    return df.groupBy(*keys, "label").agg(F.count("*").alias("class_size"))


def materialize_class_sizes(df: DataFrame) -> DataFrame:
    """Materialize ``class_sizes`` for reuse, coalesced to one partition so computing totals needs no shuffle."""
    return materialize_aggregate(class_sizes(df)).coalesce(1)


def frequent_classes(
    df: DataFrame, min_rows: int = MIN_CLASS_SIZE, sizes: DataFrame | None = None
) -> DataFrame:
    """Return the sizes of classes with at least ``min_rows`` rows. Pass precomputed ``sizes`` to avoid recounting."""
    return (class_sizes(df) if sizes is None else sizes).filter(
        F.col("class_size") >= min_rows
    )


def keep_frequent_classes(
    df: DataFrame, min_rows: int = MIN_CLASS_SIZE, sizes: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose ``label`` occurs at least ``min_rows`` times, adding that count as ``class_size``."""
    frequent = broadcast_if_small(
        add_pushdown_barrier(frequent_classes(df, min_rows, sizes))
    )
    return df.join(frequent, "label").select(*df.columns, "class_size")


def with_balanced_weights(sizes: DataFrame) -> DataFrame:
    """Add a balanced class ``weight`` to ``sizes``, so all classes have equal totals: rows / (classes * class size)."""
    mean_size = F.avg("class_size").over(Window.partitionBy())
    return sizes.withColumn("weight", mean_size / F.col("class_size"))


def training_readiness(enriched: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Count labelled rows and rows in frequent classes per target in one pass, and flag the trainable targets."""
    candidates = enriched.unpivot(["has_text"], list(targets), "target", "value")
    sizes = class_sizes(rule_labelled_texts(candidates, "value"), ["target"])

    def build_target_stats(target: str) -> Column:
        size = F.when(F.col("target") == target, F.col("class_size"))
        frequent_size = F.when(size >= MIN_CLASS_SIZE, size)
        return F.struct(
            F.lit(target).alias("target"),
            F.coalesce(F.sum(size), F.lit(0)).alias("n_labelled"),
            F.coalesce(F.sum(frequent_size), F.lit(0)).alias("n_rows"),
            F.count(frequent_size).alias("n_classes"),
        )

    readiness = sizes.select(F.inline(F.array(*map(build_target_stats, targets))))
    return readiness.withColumn(
        "trainable",
        (F.col("n_rows") >= MIN_TEXT_ROWS) & (F.col("n_classes") >= MIN_CLASSES),
    )
