SELECT feed AS source_system, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (strip(cell) = '') AS n_blank
FROM raw_cells
GROUP BY feed, column_name
