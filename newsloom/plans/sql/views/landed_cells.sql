WITH numbered AS (
    SELECT * EXCLUDE (records), unnest(records) AS written, generate_subscripts(records, 1) AS record_no
    FROM landed_files
    WHERE status = 'ok'
)
SELECT *, [if(field IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
                        'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
           FOR field IN written] AS cells
FROM numbered
