SELECT feed, column_name, cell
FROM (SELECT source_system AS feed, * EXCLUDE (ingest_seq, batch_id) FROM raw_articles)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
