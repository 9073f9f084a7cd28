WITH polled AS (
    SELECT batch_id, request_seq, place, title, url, published_at
    FROM newsapi_articles
    WHERE NOT list_has_any([title, url], ['NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                                          'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
), landed AS (
    SELECT file_path, record_no, title, url, utc(published_at) AS published_at FROM landed_records
), firsts AS (
    SELECT strip(title) AS title, published_at::date AS date
    FROM (SELECT * FROM polled UNION ALL BY NAME SELECT * FROM landed)
    WHERE strip(title) <> '' AND strip(url) <> ''
    QUALIFY row_number() OVER (
        PARTITION BY strip(url) ORDER BY batch_id NULLS LAST, request_seq, place, file_path, record_no
    ) = 1
), days AS (
    SELECT date, count(*) AS n FROM firsts WHERE date IS NOT NULL AND title NOT IN ('nan', 'None') GROUP BY date
)
SELECT *, (n + lag(n) OVER w + lag(n, 2) OVER w) / 3 AS moving_avg FROM days WINDOW w AS (ORDER BY date)
