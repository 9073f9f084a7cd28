import itertools
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from newsloom.operators import dedup, merging
from newsloom.operators.ranking import with_running_total
from newsloom.plans import merges
from newsloom.schema import RAW_ARTICLES_SCHEMA, STORED_ARTICLES_SCHEMA
from newsloom.sources.tables import read_table
from newsloom.sources.text_files import read_csv
from tests.support import rows, store, table, values

FEED_SCHEMA = "ingest_seq bigint, url string, title string, source_system string"


def test_dedup_keeps_first_record_regardless_of_row_order_and_partitioning(spark):
    rng = random.Random(4)
    urls = ["hot"] * 5 + [None, "", "a", "A", " a", "a.html"]
    records = [
        (seq, rng.choice(urls), rng.choice([None, "t"]), rng.choice([None, "X"]))
        for seq in range(400)
    ]
    shuffled = table(spark, FEED_SCHEMA, rng.sample(records, len(records))).repartition(
        5
    )

    def get_first_records(key_func):
        return sorted(
            {key_func(record): record for record in reversed(records)}.values()
        )

    assert rows(dedup.dedup_by_url(shuffled)) == get_first_records(
        lambda record: record[1]
    )
    assert rows(dedup.dedup_by_url_and_source(shuffled)) == get_first_records(
        lambda record: (record[1], record[3])
    )
    assert rows(dedup.dedup_rows(shuffled)) == get_first_records(
        lambda record: record[1:]
    )


def test_combine_feeds_drops_blanks_before_deduplicating(spark):
    records = [
        (1, "u", " ", "X"),
        (2, " u\n", " t ", "X"),
        (3, "u", "later", "X"),
        (4, "u", "nan", None),
    ]
    feed = table(spark, FEED_SCHEMA, records)
    assert rows(merging.combine_feeds(feed), "ingest_seq", "url", "title") == [
        (2, "u", "t"),
        (4, "u", "nan"),
    ]


def test_concatenate_feeds_preserves_order_with_mixed_sequence_types(spark):
    first = table(spark, FEED_SCHEMA, [(9, "u", "first", "X")])
    string_seq_records = [("a", "u", "x"), ("c", "v", "x"), ("b", "v", "y")]
    second = table(
        spark, "ingest_seq string, url string, title string", string_seq_records
    )
    assert rows(
        dedup.dedup_by_url(merging.concatenate_feeds(first, second)), "url", "title"
    ) == [("u", "first"), ("v", "y")]


def test_incremental_merge_handles_optional_stored_articles_and_is_idempotent(
    spark, tmp_path
):
    incoming = [
        dict(ingest_seq=1, url="u", published_at="junk"),
        dict(ingest_seq=2, url="v", published_at="2026-01-05"),
    ]
    data_dir = store(tmp_path / "data", "raw_articles", RAW_ARTICLES_SCHEMA, incoming)
    initial_load = merges.merge_incremental(spark, data_dir)
    assert rows(initial_load, "url", "published_at") == [
        ("u", None),
        ("v", datetime(2026, 1, 5)),
    ]
    store(
        tmp_path / "data",
        "stored_articles",
        STORED_ARTICLES_SCHEMA,
        [dict(article_id=7, url="u")],
    )
    for _ in range(2):
        merged = merges.merge_incremental(spark, data_dir, str(tmp_path / "out"))
    assert rows(merged, "url", "article_id", "ingest_seq") == [
        ("u", 7, None),
        ("v", None, 2),
    ]
    [part_file] = tmp_path.glob("out/archive/_delivery=2/*/part-*")
    assert pq.read_schema(part_file).names == merged.columns == sorted(merged.columns)


def test_compaction_preserves_articles_in_fewer_files_and_supports_later_merges(
    spark, tmp_path
):
    def merge_batch(urls, out_dir):
        incoming = [
            dict(ingest_seq=seq, url=url, published_at="2026-01-05")
            for seq, url in enumerate(urls)
        ]
        return merges.merge_incremental(
            spark,
            store(tmp_path, "raw_articles", RAW_ARTICLES_SCHEMA, incoming),
            out_dir,
        )

    source_dir = f"{tmp_path}/old"
    compacted_dir = f"{tmp_path}/new"
    with pytest.raises(FileNotFoundError):
        merges.compact_archive(spark, source_dir, compacted_dir)
    store(
        tmp_path,
        "stored_articles",
        STORED_ARTICLES_SCHEMA,
        [dict(article_id=7, url="s")],
    )
    merge_batch(["a", None], source_dir)
    expected = rows(merge_batch(["b", "a"], source_dir))
    for _ in range(2):
        assert (
            rows(merges.compact_archive(spark, source_dir, compacted_dir)) == expected
        )
    file_counts = [
        len(list(tmp_path.glob(f"{name}/archive/*/_month=2026-01/part-*")))
        for name in ("old", "new")
    ]
    assert file_counts == [2, 1]
    (tmp_path / "stored_articles.parquet").write_text("made unreadable for the test")
    assert values(merge_batch(["c", "b", None, "s"], compacted_dir), "url") == [
        None,
        "a",
        "b",
        "c",
        "s",
    ]


def test_merge_without_url_deduplicates_by_content(spark, tmp_path):
    noon = datetime(2026, 1, 5, 12)
    stored = [
        dict(article_id=article_id, url=str(article_id), title="a", published_at=noon)
        for article_id in (9, 8)
    ]
    contents = [
        ("a", "2026-01-05T13:00:00+01:00"),
        ("a", "2026-01-05 12:00:00.000001"),
        ("", "junk"),
        (None, None),
    ]
    incoming = [
        dict(ingest_seq=seq, title=title, published_at=ts)
        for seq, (title, ts) in enumerate(contents * 2)
    ]
    store(tmp_path, "stored_articles", STORED_ARTICLES_SCHEMA, stored)
    data_dir = store(tmp_path, "raw_articles", RAW_ARTICLES_SCHEMA, incoming)
    for expected_removed in ("6", "8"):
        merged = merges.merge_without_url(spark, data_dir, f"{tmp_path}/out")
        assert rows(merged, "article_id", "ingest_seq") == [
            (None, 1),
            (None, 2),
            (None, 3),
            (8, None),
        ]
        assert rows(read_csv(spark, f"{tmp_path}/out/duplicates_removed")) == [
            (expected_removed,)
        ]


def test_new_url_is_attributed_to_lowest_batch_id(spark):
    stored = table(spark, "url string", [("s",)])
    records = [(9, "a"), (9, None), (2, "a"), (2, "a"), (5, "s"), (11, None)]
    incoming = table(spark, "batch_id bigint, url string", records)
    expected = [(2, 2, 1, 1, 2), (5, 1, 0, 1, 2), (9, 2, 1, 1, 3), (11, 1, 0, 1, 3)]
    assert rows(merging.batch_contributions(stored, incoming)) == expected


def test_running_total_accumulates_across_range_partitions(spark, many_partitions):
    totals = with_running_total(
        spark.range(1000).selectExpr("id", "id % 7 AS n"), "n", "id", "total"
    )
    assert [total for _, _, total in rows(totals)] == list(
        itertools.accumulate(n % 7 for n in range(1000))
    )


def test_url_overlap_includes_disjoint_feed_pairs(spark):
    records = [
        ("u", "A"),
        (" u", "B"),
        ("u", "B"),
        ("v", "B"),
        ("w", "C"),
        (" ", "D"),
        ("u", None),
    ]
    overlap = merging.count_url_overlap(
        table(spark, "url string, source_system string", records)
    )
    assert rows(overlap) == [
        ("A", "B", 1, 2, 1),
        ("A", "C", 1, 1, 0),
        ("B", "C", 2, 1, 0),
    ]
