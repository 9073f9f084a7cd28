"""Tests for repeated span removal. All texts defined here, including the duplicates, are synthetic."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from newsloom.llm import bwt, jobs, repeated_spans
from newsloom.llm.anchors import PIECE_SCHEMA
from newsloom.llm.repeated_spans import RepeatSearchConfig, remove_repeated_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    make_long_text,
    prose,
)
from tests.support import make_arrow_table, rows, run_sql, store, to_sorted_tuples

TINY_SEARCH_CONFIG = RepeatSearchConfig(
    window=12, piece_bytes=40, shard_bytes=64, merge_bytes=300, part_bytes=200
)


def reference_span_removal(records: list[tuple], window: int) -> list[tuple]:
    """Return the expected ``(doc_id, starts, ends, kept)`` rows by indexing every byte window in a dictionary."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sort_records(records)]
    first_doc_ids = {}
    result = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(0 if doc_id is None else len(data) - window + 1):
            if (
                first_doc_ids.setdefault(data[offset : offset + window], doc_id)
                < doc_id
            ):
                removal_mask[offset : offset + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                [start for start, _ in spans],
                [end for _, end in spans],
                kept_bytes,
            )
        )
    return sort_records(result)


def check_removal(
    spark, records: list[tuple], search: RepeatSearchConfig = RepeatSearchConfig()
) -> None:
    deduped_df = remove_repeated_spans(documents(spark, records), search)
    assert rows(
        deduped_df, "doc_id", "removed.start", "removed.end", "kept"
    ) == reference_span_removal(records, search.window)


def test_bwt_merge_matches_naive_suffix_order_and_lcp():
    rng = random.Random(1)
    for _ in range(200):
        depth, symbols = rng.choice([1, 3, 9, 60, 300]), rng.choice(
            [b"a", b"ab", b"\x00\xffc"]
        )
        shards = [
            bytes(rng.choices(symbols, k=rng.randint(1, 40))) * rng.randint(1, 9)
            for _ in range(4)
        ]
        suffix_arrays, transforms = zip(
            *[bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards]
        )
        suffixes = [
            (shard * (depth + 1))[offset : offset + depth]
            for shard, offsets in zip(shards, suffix_arrays)
            for offset in offsets
        ]
        merged_order, lcp = bwt.merge(transforms, depth)
        assert sorted(merged_order) == list(range(len(suffixes)))
        assert [suffixes[row] for row in merged_order] == sorted(suffixes)
        assert list(lcp) == [
            0,
            *(
                len(os.path.commonprefix(pair))
                for pair in itertools.pairwise(sorted(suffixes))
            ),
        ]
        for stride in (2, 3, 5):
            strided_order, rounded_lcp = bwt.merge(transforms, depth, stride)
            assert list(strided_order) == list(merged_order)
            assert list(rounded_lcp) == [
                length if length == depth else length // stride * stride
                for length in lcp
            ]


@pytest.mark.parametrize(
    "search", [TINY_SEARCH_CONFIG, RepeatSearchConfig(window=9)], ids=["split", "whole"]
)
def test_removal_matches_reference_on_repetitive_random_texts(
    spark, many_partitions, search
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(90))) for _ in range(120)
    ]
    check_removal(
        spark, list(zip(rng.sample(range(-500, 500), len(texts)), texts)), search
    )


def test_splits_skewed_passage_without_missing_adjacent_repeats(spark, monkeypatch):
    rng = random.Random(3)
    search = RepeatSearchConfig(merge_bytes=1, part_bytes=2000)
    passage = " ".join(prose(rng, 20))
    contexts = [" ".join(prose(rng, 3)) for _ in range(150)]
    records = [
        (doc_id, rng.choice(contexts) + passage + rng.choice(contexts))
        for doc_id in range(400)
    ]
    original_split = repeated_spans._split
    max_part_sizes = []

    def split_spy(*args):
        parts_df = original_split(*args)
        max_part_sizes.append(
            max(size for _, size in rows(parts_df.groupBy("part").count()))
        )
        return parts_df

    monkeypatch.setattr(repeated_spans, "_split", split_spy)
    check_removal(spark, records, search)
    assert len(max_part_sizes) == 2 and max(max_part_sizes) < len(records) / 10


def test_duplicate_pieces_are_transformed_once_and_evaluated_per_doc_id(
    spark, monkeypatch
):
    text = " ".join(prose(random.Random(5), 40)).encode()
    input_sizes = []

    def repeated_intervals_spy(data, *args):
        input_sizes.append(len(data))
        return bwt.repeated_intervals(data, *args)

    monkeypatch.setattr(repeated_spans, "repeated_intervals", repeated_intervals_spy)
    pieces = [
        (doc_id, 0, 0, data, True)
        for doc_id, data in [(9, text), (3, text), (3, text), (1, text[:60]), (5, text)]
    ]
    repeated_runs, _ = repeated_spans._find_repeated_runs(
        make_arrow_table(f"{PIECE_SCHEMA}, is_final boolean", pieces),
        RepeatSearchConfig(),
    )
    full_spans = [(doc_id, 0, len(text)) for doc_id in (5, 9)]
    assert to_sorted_tuples(repeated_runs.select(["doc_id", "start", "end"])) == [
        (3, 0, 60),
        (3, 0, 60),
        *full_spans,
    ]
    assert input_sizes == [len(text) + 60]


def test_removes_only_cross_document_repeats_of_at_least_one_window(spark):
    text = "".join(random.Random(4).choices("abcdefgh", k=200))
    texts = [
        text[:100],
        text[100:],
        text[20:69],
        text[20:70],
        text[70:130],
        "z" * 500,
        f"{text[:50]}-{text[150:]}",
    ]
    deduped_df = remove_repeated_spans(documents(spark, list(enumerate(texts))))
    assert [
        kept_bytes.decode() for _, kept_bytes in rows(deduped_df, "doc_id", "kept")
    ] == [*texts[:3], "", *texts[4:6], "-"]


def test_handles_null_long_and_duplicate_rows_and_spans_ending_mid_character(spark):
    texts = [*EDGE_CASE_TEXTS, make_long_text(9000), "x" * 200_000]
    records = [(doc_id, text) for text in texts for doc_id in (None, 7, 7, 2**63 - 1)]
    check_removal(
        spark, [*records, (8, "x" * 60), (9, "雪" * 20 + "降"), (10, "雪" * 20 + "限")]
    )


def test_job_deduplicates_sample_passages_and_handles_empty_input(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    records = to_sorted_tuples(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(ends) - sum(starts),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, starts, ends, kept_bytes) in zip(
            records, reference_span_removal(records, 50)
        )
    ]
    assert (
        rows(jobs.passage_dedup(spark, data_dir, out_dir=f"{tmp_path}/cut")) == expected
    )
    assert (
        rows(
            jobs.passage_dedup(
                spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
            )
        )
        == []
    )
