WITH split AS (
    SELECT article_id, form, regexp_extract_all(body, '[\p{L}\p{N}_]{2,}') AS words
    FROM archive_texts UNPIVOT (body FOR form IN (plain, doubled))
), kept AS (
    SELECT *, lead(word) OVER (PARTITION BY article_id, form ORDER BY place) AS follower
    FROM (SELECT article_id, form, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WHERE word NOT IN (SELECT word FROM stop_words)
)
SELECT article_id, form, term, count(*) AS tf
FROM (SELECT article_id, form, unnest([word, word || ' ' || follower]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY ALL
