SELECT * REPLACE (lowered(plain) AS plain), lowered(text) AS doubled
FROM (
    SELECT *, concat(title, ' ', description) AS plain, concat(title, title, ' ', description) AS text
    FROM stored_articles
)
