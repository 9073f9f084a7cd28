import json
from datetime import datetime

import pytest
from newsloom.plans import serving
from newsloom.plans.sql import load_statements
from newsloom.schema import RAW_ARTICLES_SCHEMA, STORED_ARTICLES_SCHEMA
from newsloom.sources.article_store import ArticleStore, StoreCorruptedError
from tests.support import rows, run_sql, store, table, to_sorted_tuples, values


@pytest.mark.parametrize("limit", [0, 10, 20_000, None])
def test_latest_articles_include_full_record(spark, data_dir, limit):
    archive = run_sql(
        data_dir,
        "FROM stored_articles ORDER BY published_at DESC NULLS LAST, article_id",
    ).to_pylist()
    actual = rows(
        serving.serve_latest_articles(spark, data_dir, limit=limit),
        "position",
        "article_id",
        "record",
    )
    expected = [
        (position, article["article_id"])
        for position, article in enumerate(archive[:limit], 1)
    ]
    assert [row[:2] for row in actual] == expected
    for (*_, record_json), article in zip(actual, archive):
        record = json.loads(record_json)
        timestamps = {
            name: record[name] and datetime.fromisoformat(record[name])
            for name in ("published_at", "fetched_at")
        }
        assert record | timestamps == article


def test_category_filter_prevents_sql_injection(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    archive = [
        dict(article_id=1, url="a", category=payload),
        dict(article_id=2, url="b"),
    ]
    data_dir = store(
        tmp_path / "data", "stored_articles", STORED_ARTICLES_SCHEMA, archive
    )
    result = serving.serve_category_articles(
        spark, data_dir, str(tmp_path), category=payload
    )
    assert values(result, "article_id") == [1]
    [record] = values(spark.read.text(f"{tmp_path}/category_articles_json"), "value")
    assert json.loads(record)["title"] is None
    serving.serve_category_counts(spark, data_dir, str(tmp_path))
    assert '{"category":null,"n":1}' in values(
        spark.read.text(f"{tmp_path}/category_counts_json"), "value"
    )


def test_store_load_matches_merge_with_increasing_ids_and_is_idempotent(
    spark, data_dir, tmp_path
):
    loaded = serving.load_article_store(
        spark, data_dir, str(tmp_path), table="sample_articles"
    ).toArrow()
    merged = run_sql(
        data_dir,
        f"FROM ({load_statements()['merge_incremental']}) WHERE url IS NOT NULL",
    )
    content_columns = loaded.column_names[1:]
    assert to_sorted_tuples(loaded.select(content_columns)) == to_sorted_tuples(
        merged.select(content_columns)
    )
    ids_by_url = dict(to_sorted_tuples(loaded.select(["url", "article_id"])))
    source_rows = to_sorted_tuples(merged.select(["ingest_seq", "article_id", "url"]))
    assert all(
        ids_by_url[url] == article_id
        for seq, article_id, url in source_rows
        if seq is None
    )
    assert [ids_by_url[url] for *_, url in source_rows] == sorted(
        set(ids_by_url.values())
    )
    serving.load_article_store(spark, data_dir, str(tmp_path), table="sample_articles")
    assert rows(spark.sql("SELECT * FROM sample_articles")) == to_sorted_tuples(loaded)


def test_incremental_load_assigns_higher_ids_and_verify_detects_corruption(
    spark, tmp_path
):
    article_store = ArticleStore.open(
        spark, "small_articles", str(tmp_path / "articles")
    )
    first_batch = table(
        spark,
        RAW_ARTICLES_SCHEMA,
        [dict(ingest_seq=50, url="a"), dict(ingest_seq=51, url=None)],
    )
    second_batch = table(
        spark,
        RAW_ARTICLES_SCHEMA,
        [dict(ingest_seq=-7, url="b"), dict(ingest_seq=-5, url="a")],
    )
    article_store.load(first_batch)
    with pytest.raises(StoreCorruptedError):
        article_store.verify(second_batch)
    article_store.load(second_batch)
    assert rows(article_store.read(), "article_id", "url") == [(1, "a"), (2, "b")]
    assert article_store.verify(first_batch, second_batch) == 2
    assert rows(
        serving.serve_category_counts(spark, str(tmp_path), table="small_articles")
    ) == [(None, 2)]
    article_store.read().limit(1).write.insertInto("small_articles")
    with pytest.raises(StoreCorruptedError):
        article_store.verify()
