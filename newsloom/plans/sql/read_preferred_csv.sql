SELECT ingest_seq, batch_id,
       if(COLUMNS(* EXCLUDE (ingest_seq, batch_id)) IN (
              '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
              '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
          ), NULL, COLUMNS(* EXCLUDE (ingest_seq, batch_id)))
FROM raw_articles
