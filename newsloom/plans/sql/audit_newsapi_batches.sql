SELECT batch_id,
       CASE WHEN bool_or(usable AND request_seq = 0) THEN 'main' WHEN bool_or(usable) THEN 'fallback'
            ELSE 'failed' END AS outcome,
       count(*) AS n_requests, count(*) FILTER (NOT usable) AS n_failed,
       (SELECT count(*) FROM newsapi_entries e WHERE e.batch_id = r.batch_id) AS n_articles,
       (SELECT count(DISTINCT entry ->> 'url') FROM newsapi_entries e WHERE e.batch_id = r.batch_id) AS n_urls
FROM newsapi_requests r
GROUP BY batch_id
