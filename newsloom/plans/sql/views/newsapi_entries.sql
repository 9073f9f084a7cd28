SELECT batch_id, request_seq, last_fetched, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
FROM (SELECT *, json_extract(if(used, body, NULL), '$.articles[*]') AS entries FROM newsapi_requests)
