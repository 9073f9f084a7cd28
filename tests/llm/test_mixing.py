import heapq
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from newsloom.llm import jobs
from newsloom.llm.mixing import Mixture, capped_mixture, mix_sources, select_mixed_rows
from newsloom.llm.pfair import pfair_schedule
from tests.llm.support import DOCUMENTS_SCHEMA, documents, capture_plan
from tests.support import rows, store, table, values


def build_pfair_schedule(spark, shares: list[int], frame_slots: int | None = None):
    return pfair_schedule(
        table(spark, "lane int, share bigint", enumerate(shares)),
        frame_slots=frame_slots,
    )


def earliest_deadline_first(shares: list[int], n_slots: int) -> list[int]:
    weights = [Fraction(share, sum(shares)) for share in shares]
    slot_counts = Counter()
    lanes = []
    for slot in range(n_slots):
        released = [
            lane
            for lane, weight in enumerate(weights)
            if weight and slot_counts[lane] // weight <= slot
        ]
        lanes.append(
            min(released, key=lambda lane: -(-(slot_counts[lane] + 1) // weights[lane]))
        )
        slot_counts[lanes[-1]] += 1
        assert all(
            abs(slot_counts[lane] - weight * (slot + 1)) < 1
            for lane, weight in enumerate(weights)
        )
    return lanes


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    )


@pytest.mark.parametrize(
    "shares", [[1], [0, 30, *[1] * 20], random.Random(8).choices(range(40), k=15)]
)
def test_schedule_matches_sequential_reference_over_one_period(spark, shares):
    assert [
        lane for _, lane, _ in rows(build_pfair_schedule(spark, shares))
    ] == earliest_deadline_first(shares, sum(shares))


@pytest.mark.parametrize("frame_slots", [1, 7, 100])
def test_framed_schedule_matches_single_pass_schedule(spark, frame_slots):
    rng = random.Random(frame_slots)
    shares = [0, 1, 401, *rng.choices(range(1, 6), k=8), *rng.choices(range(150), k=6)]
    lanes = earliest_deadline_first(shares, sum(shares))
    expected = [
        (slot, lane, lanes[:slot].count(lane)) for slot, lane in enumerate(lanes)
    ]
    assert rows(build_pfair_schedule(spark, shares, frame_slots)) == expected


def test_many_small_sources_below_cap_keep_all_rows(spark):
    sizes = {f"large {i}": 200 for i in range(11)} | {
        f"small {i}": 5 for i in range(300)
    }
    docs_df = make_corpus(spark, sizes)
    result = rows(
        mix_sources(docs_df, capped_mixture(docs_df)),
        "slot",
        "in_mix",
        "source",
        "weight",
        "release",
        "deadline",
    )
    assert [row[:2] for row in result] == [(slot, True) for slot in range(3700)]
    for slot, _, source, weight, release, deadline in result:
        assert weight == sizes[source] / 3700 and release <= slot < deadline


def test_rare_and_null_sources_keep_exact_weights_in_large_table(spark):
    docs_df = make_corpus(
        spark, {"rare": 3, None: 1, **{f"common {i}": 1000 for i in range(10)}}
    )
    mixed_df = mix_sources(docs_df, capped_mixture(docs_df))
    assert rows(mixed_df, "slot", "in_mix") == [(slot, True) for slot in range(10_004)]
    assert rows(mixed_df.where("source IS NULL"), "release", "deadline", "weight") == [
        (0, 10_004, 1 / 10_004)
    ]
    rare_rows = rows(mixed_df.where("source = 'rare'"), "release", "deadline", "weight")
    assert rare_rows == [
        (0, 3335, 3 / 10_004),
        (3334, 6670, 3 / 10_004),
        (6669, 10_004, 3 / 10_004),
    ]
    assert mixed_df.where("slot < release OR slot >= deadline").isEmpty()


def test_job_keeps_lag_below_one_block_for_five_thousand_sources(spark, tmp_path):
    rng = random.Random(9)
    sizes = {None: 2} | {
        f"s{i:04}": rng.randint(1, 7) if i >= 10 else 2000 for i in range(4999)
    }
    records = [
        (doc_id, None, None, source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    mixed_rows = rows(
        jobs.source_mix(spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, records)),
        "slot",
        "source",
        "in_mix",
    )
    sources = list(sizes)
    total = len(records)
    slot_counts = Counter()
    ready_heap = []
    releases = defaultdict(list, {0: list(range(len(sources)))})
    for slot in range(total):
        for lane in releases.pop(slot, []):
            heapq.heappush(
                ready_heap,
                (-(-(slot_counts[lane] + 1) * total // sizes[sources[lane]]), lane),
            )
        _, lane = heapq.heappop(ready_heap)
        assert mixed_rows[slot] == (slot, sources[lane], True)
        # A source's lag is highest just before it is scheduled and lowest just after.
        weight = Fraction(sizes[sources[lane]], total)
        assert (
            weight * slot - slot_counts[lane] < 1
            and slot_counts[lane] + 1 - weight * (slot + 1) < 1
        )
        slot_counts[lane] += 1
        releases[max(slot_counts[lane] // weight, slot + 1)].append(lane)


@pytest.mark.parametrize("n_strays", [0, 1, 12])
def test_infeasible_cap_keeps_all_rows(spark, n_strays):
    sizes = {"web": 10_000} | dict.fromkeys([None, *map(str, range(20))][:n_strays], 1)
    assert dict(rows(capped_mixture(make_corpus(spark, sizes)).shares)) == sizes


def test_job_uses_weights_table_and_handles_empty_input(spark, tmp_path):
    assert (
        rows(jobs.source_mix(spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, [])))
        == []
    )
    weights = [("web", 2 * 10**12), ("web", 10**12 + 1), (None, 10**12), ("absent", 5)]
    store(tmp_path, "source_weights", "source string, share bigint", weights)
    store(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        [
            (doc_id, None, None, ["web", None, "other"][doc_id % 3])
            for doc_id in range(90)
        ],
    )
    assert Counter(
        values(jobs.source_mix(spark, str(tmp_path)).where("in_mix"), "source")
    ) == {"web": 30, None: 10}


def test_mix_includes_partial_final_blocks(spark):
    docs_df = make_corpus(spark, {"a": 400, "b": 9, "c": 1})
    assert (
        rows(
            mix_sources(docs_df, capped_mixture(docs_df, cap=1, block_size=8), 8),
            "in_mix",
        )
        == [(True,)] * 410
    )


def test_blocks_follow_schedule_until_a_source_is_exhausted(
    spark, many_partitions, capsys
):
    docs_df = make_corpus(
        spark, {"books": 41, "web": 600, None: 30, "tiny": 30, "spam": 5}
    )
    mixture = Mixture({"web": 70, "books": 20, "spam": 0, "absent": 50}, rest=10)
    mixed_df = mix_sources(docs_df, mixture, block_size=2)
    result = rows(
        mixed_df, "slot", "source", "release", "deadline", "in_mix", "weight", "doc_id"
    )
    assert [row[:-1] for row in result[:5]] == [
        (None, "spam", None, None, False, 0.0)
    ] * 5

    lanes = earliest_deadline_first([1, 2, 7], 500)
    end_slot = [slot for slot, lane in enumerate(lanes) if lane == 1][21]
    for slot, source, release, deadline, in_mix, weight, _ in result[5:]:
        assert (lanes[slot], weight) == {"books": (1, 0.2), "web": (2, 0.7)}.get(
            source, (0, 0.1)
        )
        assert release <= slot < deadline and in_mix == (slot < end_slot)
    assert sorted(
        Counter(slot for slot, *_ in result[5:] if slot < end_slot).values()
    ) == [1] + [2] * (end_slot - 1)
    assert rows(
        mix_sources(docs_df.repartition(5), mixture, 2), "slot", "doc_id"
    ) == rows(mixed_df, "slot", "doc_id")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capture_plan(mixed_df, capsys),
    )


def test_only_dominant_source_is_downsampled(spark):
    docs_df = make_corpus(
        spark,
        {
            "hot": 700,
            "a": 100,
            "b": 97,
            None: 3,
            **{f"stray {i}": 1 for i in range(100)},
        },
    )
    mixture = capped_mixture(docs_df, cap=0.25, min_kept=0.4)
    assert dict(rows(mixture.shares.where("share > 1"))) == {
        "hot": 100,
        "a": 100,
        "b": 97,
        None: 3,
    }
    assert (
        values(capped_mixture(docs_df, min_kept=0).shares.where("share > 3"), "share")
        == [14] * 3
    )
    mixed_df = select_mixed_rows(docs_df, mixture)
    assert mixed_df.columns == docs_df.columns
    sources = [row.source for row in mixed_df.collect()]
    assert len(sources) == 400
    assert all(
        abs(sources[:length].count("hot") - length / 4) < 1 for length in range(401)
    )


def test_duplicate_and_null_ids_get_slots_and_empty_mixture_selects_no_rows(spark):
    docs_df = documents(spark, [(None, "a"), (None, "a"), (1, None), (1, "")])
    assert rows(mix_sources(docs_df, Mixture({}, rest=3)), "slot", "in_mix") == [
        (slot, True) for slot in range(4)
    ]
    assert (
        rows(mix_sources(docs_df, Mixture({})), "slot", "in_mix") == [(None, False)] * 4
    )
    assert rows(select_mixed_rows(docs_df, Mixture({}, rest=3))) == rows(docs_df)
    with pytest.raises(ValueError):
        Mixture({"web": 0.7})
