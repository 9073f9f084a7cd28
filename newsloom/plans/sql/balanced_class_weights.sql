SELECT label, count(*) AS class_size, sum(class_size) OVER () / (count(*) OVER () * class_size) AS weight
FROM titled
GROUP BY label
HAVING class_size >= 5
