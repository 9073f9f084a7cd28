SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq, batch_id, url) FROM raw_articles GROUP BY ALL
