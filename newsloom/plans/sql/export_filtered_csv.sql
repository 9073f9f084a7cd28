SELECT * EXCLUDE (date) REPLACE (
    nullif(author, '') AS author, nullif(title, '') AS title, nullif(url, '') AS url, nullif(content, '') AS content
)
FROM served
WHERE country IN ('Pakistan', 'Iran', 'Palestine', 'Israel', 'United States')
  AND date BETWEEN '2026-03-01' AND '2026-04-23'
