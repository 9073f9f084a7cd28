import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm import jobs
from newsloom.llm.packing import (
    split_into_pieces,
    find_best_fit_combination,
    interleave,
    pack_pieces,
    plan_sequences,
)
from newsloom.llm.token_ids import ID_BYTES
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    make_long_text,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import apply_column_function, rows, store, table, values


def check_layout(placements: list[tuple], capacity: int) -> int:
    """Assert that sorted ``(sequence_id, offset, length)`` rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_best_fit_combination_matches_brute_force_optimum():
    rng = random.Random(4)
    for _ in range(300):
        lengths, capacity = rng.choices(
            range(1, 30), k=rng.randrange(9)
        ), rng.randrange(70)
        subset_sums = {
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in combinations(lengths, size)
        }
        chosen = find_best_fit_combination(Counter(lengths), capacity)
        assert Counter(chosen) <= Counter(lengths)
        assert sum(chosen) == max(total for total in subset_sums if total <= capacity)


def test_plan_beats_best_fit_decreasing_and_stays_small_for_large_counts():
    assert list(plan_sequences({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]
    counts = {length: 10**12 // length for length in range(1, 2049)}
    plan = list(plan_sequences(counts, 2048))
    planned_counts = Counter()
    for combination, repeats in plan:
        planned_counts.update(
            {length: copies * repeats for length, copies in combination.items()}
        )
    assert planned_counts == counts and len(plan) < 3 * 2048
    assert (
        sum(repeats for _, repeats in plan)
        <= 1.0001 * sum(length * n for length, n in counts.items()) / 2048
    )


def test_sequences_contain_all_tokens_at_reported_offsets(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(5000),
        " a" * 63,
        " a" * 64,
        *(" ".join(prose(rng, n)) for n in range(60)),
    ]
    records = [*enumerate(texts), (3, "a"), (None, "no id")]
    pieces = []
    for (doc_id, _), ids in zip(
        records, reference_token_ids([text for _, text in records], 0)
    ):
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            pieces.append(
                (doc_id, piece_index, start, np.array(ids[start:end], "<u4").tobytes())
            )

    packed_df = jobs.pack_sequences(
        spark,
        store(tmp_path, "documents", DOCUMENTS_SCHEMA, records),
        64,
        out_dir=f"{tmp_path}/out",
    )
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == sort_records(
        (*piece, len(ids) // 4, zlib.crc32(ids)) for *piece, ids in pieces
    )
    min_sequences = -(-sum(len(ids) // 4 for *_, ids in pieces) // 64)
    assert (
        check_layout(rows(packed_df, "sequence_id", "offset", "length"), 64)
        <= min_sequences + 1
    )
    sequences = dict(rows(spark.read.parquet(f"{tmp_path}/out"), "sequence_id", "ids"))
    for sequence_id, offset, length, checksum in rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_handles_skewed_lengths_and_conflicting_columns(spark, many_partitions):
    records = [(doc_id, 0, 30 if doc_id % 3 else 40) for doc_id in range(900)]
    pieces_df = with_conflicting_columns(
        table(spark, "doc_id bigint, nth int, ids_in_it bigint", records)
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"piece": pieces_df.nth, "length": pieces_df.ids_in_it}),
        100,
    )
    assert check_layout(rows(packed_df, "sequence_id", "offset", "length"), 100) == 300
    assert set(rows(packed_df, "rank", "place", "slice", "`odd.name`")) == {
        ("mine", "mine", "mine", 7)
    }


def test_checksums_use_packed_ids_even_if_no_sequences_are_written(
    spark, tmp_path, monkeypatch
):
    texts = ["one short text", "and another, a little longer"]
    packed_ids = []

    def pack_and_duplicate_ids(pieces_df, capacity):
        packed_df = pack_pieces(pieces_df, capacity)
        packed_ids.extend(ids for _, ids in rows(packed_df, "doc_id", "ids"))
        return packed_df.withColumn("ids", F.concat("ids", "ids"))

    monkeypatch.setattr(jobs, "pack_pieces", pack_and_duplicate_ids)
    result_df = jobs.pack_sequences(
        spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )
    assert [
        np.frombuffer(ids, f"<u{ID_BYTES}").tolist() for ids in packed_ids
    ] == reference_token_ids(texts, 0)
    assert rows(result_df, "doc_id", "ids_crc32") == [
        (doc_id, zlib.crc32(ids * 2)) for doc_id, ids in enumerate(packed_ids)
    ]


def test_every_window_of_sequences_preserves_source_proportions(spark):
    source_lengths = (
        [("books", 100)] * 500 + [("web", 50)] * 600 + [("chat", 10)] * 2000
    )
    records = [
        (doc_id, 0, *source_length)
        for doc_id, source_length in enumerate(source_lengths)
    ]
    packed_df = pack_pieces(
        table(spark, "doc_id bigint, piece int, source string, length bigint", records),
        100,
    )
    assert check_layout(rows(packed_df, "sequence_id", "offset", "length"), 100) == 1000
    sources = list(dict(rows(packed_df, "sequence_id", "source")).values())
    for start in range(900):
        source_counts = Counter(sources[start : start + 100])
        assert all(
            abs(source_counts[source] - share) <= 4
            for source, share in {"books": 50, "web": 30, "chat": 20}.items()
        )


def test_interleave_is_a_permutation_and_does_not_overflow(spark):
    for total in (1, 2, 6, 210):
        assert values(spark.range(total), interleave(F.col("id"), total)) == list(
            range(total)
        )
    total = 10**15
    first, last = apply_column_function(
        spark, lambda name: interleave(F.col(name), total), [1, total - 1], "bigint"
    )
    assert first + last == total


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert rows(pack_pieces(split_into_pieces(documents(spark, [])))) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 11), (2, 0, None)],
            ),
            10,
        )
