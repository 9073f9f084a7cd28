SELECT *, count(*) OVER (PARTITION BY label) AS class_size FROM titled QUALIFY class_size >= 5
