SELECT facet, item, row_number() OVER (PARTITION BY facet ORDER BY item) AS position
FROM served UNPIVOT (item FOR facet IN (source_system, category, country))
GROUP BY facet, item
