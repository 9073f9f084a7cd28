SELECT *, usable AND (request_seq = 0 OR NOT bool_or(usable AND request_seq = 0) OVER poll) AS used,
       max(fetched_at) OVER poll AS last_fetched
FROM (
    SELECT DISTINCT *,
           coalesce(status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT', false) AS usable
    FROM newsapi_responses
)
WINDOW poll AS (PARTITION BY batch_id)
