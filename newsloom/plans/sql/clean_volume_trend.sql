WITH firsts AS (
    SELECT strip(title) AS title, published_at::date AS date
    FROM timed_rows
    WHERE strip(title) <> '' AND strip(url) <> ''
    QUALIFY row_number() OVER (PARTITION BY strip(url) ORDER BY ingest_seq) = 1
), days AS (
    SELECT date, count(*) AS n FROM firsts WHERE date IS NOT NULL AND title NOT IN ('nan', 'None') GROUP BY date
)
SELECT *, (n + lag(n) OVER w + lag(n, 2) OVER w) / 3 AS moving_avg FROM days WINDOW w AS (ORDER BY date)
