import math
import statistics
from collections import Counter
from fractions import Fraction

import pytest

from newsloom.operators import labelling
from newsloom.plans import labels
from tests.support import rows, table, values


def classes(spark, class_sizes):
    row_labels = [
        f"class {i}" for i, size in enumerate(class_sizes) for _ in range(size)
    ]
    return table(spark, "id bigint, label string", enumerate(row_labels))


def check_split(records: list[tuple], test_fraction: Fraction) -> None:
    class_sizes = Counter(label for _, label, _ in records)
    test_counts = Counter(label for _, label, split in records if split == "test")
    assert len({key for key, *_ in records}) == len(records)
    assert test_counts.total() == math.ceil(test_fraction * len(records))
    assert all(
        abs(test_counts[label] - Fraction(test_counts.total() * size, len(records))) < 1
        for label, size in class_sizes.items()
    )


def test_sampling_jobs_use_labelled_titles(spark, data_dir):
    labelled = rows(
        labels.labelled_titles(spark, data_dir), "article_id", "label", "class_size"
    )
    split = rows(labels.stratified_split(spark, data_dir))
    assert [record[:2] for record in split] == [record[:2] for record in labelled]
    check_split(split, Fraction(3, 10))

    sample = rows(labels.cap_per_class(spark, data_dir))
    class_sizes = sorted({record[1:] for record in labelled})
    expected_ranks = [
        (label, i + 1) for label, size in class_sizes for i in range(min(size, 200))
    ]
    assert [record[:2] for record in sample] == expected_ranks
    assert len(
        {(article_id, label, size) for label, _, article_id, size in sample}
        & set(labelled)
    ) == len(sample)


def test_drops_rare_classes_and_balances_class_weights(spark):
    labelled = classes(spark, [15, 5, 4])
    assert Counter(values(labelling.keep_frequent_classes(labelled), "class_size")) == {
        15: 15,
        5: 5,
    }
    weights = labelling.with_balanced_weights(labelling.frequent_classes(labelled))
    assert rows(weights) == [("class 0", 15, pytest.approx(2 / 3)), ("class 1", 5, 2.0)]


def test_training_readiness_requires_minimum_row_count(spark):
    topics = ["a"] * 14 + ["b"] * 5 + ["c"] * 4 + ["general", None]
    records = [
        (True, topic, " Other" if topic == "a" else "Peru", "Unknown")
        for topic in topics
    ]
    records.append((False, "a", "x", "x"))
    enriched = table(
        spark, "has_text boolean, topic string, place string, nothing string", records
    )
    assert rows(
        labelling.training_readiness(enriched, ["topic", "place", "nothing"])
    ) == [
        ("nothing", 0, 0, 0, False),
        ("place", 25, 25, 2, True),
        ("topic", 23, 19, 2, False),
    ]
