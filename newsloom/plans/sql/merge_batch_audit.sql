WITH new AS (
    SELECT min(batch_id) AS batch_id FROM raw_articles ANTI JOIN stored_articles USING (url) GROUP BY url
), batches AS (
    SELECT batch_id, count(*) AS rows_in, (SELECT count(*) FROM new WHERE new.batch_id = r.batch_id) AS added
    FROM raw_articles r
    GROUP BY batch_id
)
SELECT *, rows_in - added AS duplicates,
       ((SELECT count(*) FROM stored_articles) + sum(added) OVER (ORDER BY batch_id))::bigint AS rows_after
FROM batches
