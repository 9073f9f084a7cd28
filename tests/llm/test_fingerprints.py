import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from newsloom.llm.fingerprints import (
    BottomKSketcher,
    compare_versions,
    fingerprint_documents,
    sketch_from_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    reference_shingles,
    prose,
)
from tests.support import rows, table

TEXT_PAIRS_SCHEMA = "doc_id bigint, text string, other string"


def compute_estimated_and_exact(
    spark, n_words: int, sketcher: BottomKSketcher
) -> list[tuple]:
    rng = random.Random(n_words)
    records = []
    exact = []
    for doc_id in range(60):
        words = prose(rng, n_words)
        texts = " ".join(words), " ".join(
            words[rng.randrange(n_words) :] + prose(rng, rng.randrange(n_words))
        )
        a, b = (reference_shingles(text, sketcher.width) for text in texts)
        records.append((doc_id, *texts))
        exact.append((doc_id, len(a), len(a & b) / len(a | b), len(a & b) / len(a)))
    comparison_df = compare_versions(
        table(spark, TEXT_PAIRS_SCHEMA, records), ["other"], sketcher
    )
    return list(
        zip(
            rows(comparison_df, "doc_id", "n_shingles", "near_other", "within_other"),
            exact,
        )
    )


def test_estimates_are_exact_for_small_texts(spark):
    assert all(
        estimate == pytest.approx(exact)
        for estimate, exact in compute_estimated_and_exact(spark, 25, BottomKSketcher())
    )


def test_estimates_are_accurate_and_unbiased_for_large_texts(spark):
    pairs = compute_estimated_and_exact(spark, 3000, BottomKSketcher(k=256))
    for metric_idx, scale in ((1, 3000), (2, 1), (3, 1)):
        errors = [
            (estimate[metric_idx] - exact[metric_idx]) / scale
            for estimate, exact in pairs
        ]
        assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.2


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    sketcher = BottomKSketcher()
    words = make_long_text().split()
    chunks = [
        (None, " ".join(words[i : i + 1004])) for i in range(0, len(words), 1000)
    ] + [(1, None)]
    merged = sketcher.merge_groups(
        fingerprint_documents(documents(spark, chunks)), ["doc_id"]
    )
    expected = rows(
        fingerprint_documents(documents(spark, [(None, make_long_text()), (1, "")])),
        "doc_id",
        "sketch",
    )
    assert rows(merged) == expected
    halves = table(
        spark, TEXT_PAIRS_SCHEMA, [(None, " ".join(words[:504]), " ".join(words[500:]))]
    )
    assert (
        rows(
            compare_versions(halves, ["other"]),
            "doc_id",
            sketcher.merge("sketch", "other_sketch"),
        )
        == expected[:1]
    )


def test_edge_case_texts_match_only_themselves(spark):
    records = [
        (doc_id, text, other)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for other in (text, "something else")
    ]
    comparison_df = compare_versions(
        table(spark, TEXT_PAIRS_SCHEMA, records), ["other"]
    )
    fingerprints_match = F.col("fingerprint") == F.col("other_fingerprint")
    results = rows(
        comparison_df,
        F.expr("text <=> other"),
        fingerprints_match,
        "near_other",
        "within_other",
    )
    assert set(results) == {
        (True, True, 1.0, 1.0),
        (False, False, 0.0, 0.0),
        (False, False, 0.0, 1.0),
    }
    assert all(
        sketch == parsed
        for sketch, parsed in rows(
            comparison_df, "sketch", sketch_from_text("fingerprint")
        )
    )
    assert rows(fingerprint_documents(documents(spark, []))) == []
