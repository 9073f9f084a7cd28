import hashlib
import random
import re

import pyarrow.parquet as pq

from newsloom.llm.digest_index import DigestIndex, drop_exact_duplicates
from tests.llm.support import documents, make_long_text, capture_plan
from tests.support import rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    records = [
        (1, "ab"),
        (2, "a\tb\n"),
        (3, "a \x0bb"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, "AB"),
        (7, "AB"),
    ]
    records += [
        (None, "AB"),
        (None, "alone"),
        (8, make_long_text()),
        (9, make_long_text().replace(" ", "\r\n")),
    ]
    decisions = DigestIndex.open(spark).add(documents(spark, records))
    assert rows(decisions, *DECISION_COLUMNS) == [
        *[
            (None, None, 1, True),
            (None, 7, 3, False),
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
        ],
        *[
            (4, 4, 1, True),
            (5, 5, 2, True),
            (6, 5, 2, False),
            (7, 7, 3, False),
            (7, 7, 3, True),
        ],
        *[(8, 9, 2, False), (9, 9, 2, True)],
    ]
    digests = dict(rows(decisions, "doc_id", "text_sha256"))
    assert [digests[2], digests[4], digests[5]] == [
        hashlib.sha256(t.encode()).hexdigest() for t in ("ab", "a b", "")
    ]


def test_incremental_dedup_matches_brute_force(spark):
    def remove_whitespace(text: str) -> str:
        return text.replace(" ", "").replace("\n", "")

    rng = random.Random(1)
    index = DigestIndex.open(spark)
    keep_ids = {}
    for ids in (range(0), range(200, 350), range(150)):
        records, expected = [
            (doc_id, "".join(rng.choices("aé \n", k=rng.randrange(9))))
            for doc_id in ids
        ], []
        for doc_id, text in records:
            matches = [
                (-len(other), other_id)
                for other_id, other in records
                if remove_whitespace(other) == remove_whitespace(text)
            ]
            keep_id = keep_ids.setdefault(remove_whitespace(text), min(matches)[1])
            expected.append((doc_id, keep_id, len(matches), doc_id == keep_id))
        assert rows(index.add(documents(spark, records)), *DECISION_COLUMNS) == expected


def test_deduplicates_later_batches_against_persisted_index(spark, tmp_path, capsys):
    DigestIndex.open(spark, f"{tmp_path}/index", buckets=3).add(
        documents(spark, [(n, f"text {n}") for n in range(50)])
    )
    assert not spark.catalog.listTables(pattern="bucketed*")
    index = DigestIndex.open(spark, f"{tmp_path}/index")
    second_batch = documents(spark, [(60, "text   7"), (61, "new"), (62, "new")])
    for _ in range(2):
        assert rows(index.add(second_batch), *DECISION_COLUMNS) == [
            (60, 7, 1, False),
            (61, 61, 2, True),
            (62, 61, 2, False),
        ]
    assert index.entries.read().count() == 51

    compacted = index.compact_into(f"{tmp_path}/compacted")
    assert rows(compacted.entries.read()) == rows(index.entries.read())
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("compacted/part-*")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    batch_df = spark.range(9).selectExpr("binary(string(id)) AS digest")
    plan = capture_plan(
        batch_df.join(index.entries.read().hint("merge"), "digest", "left_anti"), capsys
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_retained_rows_are_unchanged_and_unique(spark):
    docs = documents(
        spark,
        [(1, "a", "en"), (1, "a", "en"), (1, "b"), (None, "c"), (None, "d"), (2, "a")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df) == rows(docs.filter("NOT doc_id <=> 2").distinct())
