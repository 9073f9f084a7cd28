SELECT ingest_seq, published_at, published_at::date AS published_date, fetched_at FROM timed_rows
