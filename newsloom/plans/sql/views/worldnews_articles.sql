WITH polls AS (
    SELECT DISTINCT batch_id, fetched_at, json_extract(if(json_valid(body), body, NULL), '$.news[*]') AS entries
    FROM worldnews_responses
    WHERE status = 200
), flat AS (
    SELECT *, entry ->> 'url' AS url, entry ->> 'publish_date' AS published
    FROM (SELECT batch_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM polls)
)
SELECT batch_id, entry ->> 'source' AS source_name, entry ->> 'title' AS title, entry ->> 'text' AS description, url,
       utc(published) AS published_at, fetched_at, entry ->> 'country' AS country, 'geopolitics' AS category,
       url AS domain, entry ->> 'language' AS language, entry ->> 'image' AS social_image,
       'WorldNewsAPI' AS source_system
FROM flat
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, url ORDER BY place) = 1
