SELECT row_number() OVER (ORDER BY published_at DESC NULLS LAST, ingest_seq) AS position,
       ingest_seq, published_at, title, url
FROM timed_rows
