SELECT * FROM first_rows
