SELECT term, len(string_split(term, ' '))::int AS n_words, sum(tf)::bigint AS occurrences, count(*) AS n_articles
FROM archive_terms
WHERE form = 'plain'
GROUP BY term
