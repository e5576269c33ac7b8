-- Entrants to class 1 and how many of them reached each primary grade.
WITH c AS (
    SELECT student_id, min(year) AS entry_year FROM enrolments
    WHERE class = 1 AND upper(trim(status, E' \t\n\r')) = 'N' GROUP BY student_id
),
t AS (
    SELECT c.student_id, entry_year, max(class) AS top
    FROM c JOIN enrolments e ON e.student_id = c.student_id AND e.year >= entry_year GROUP BY ALL
)
SELECT entry_year, CAST(g AS INTEGER) AS grade, count(*) AS n_entrants, count(*) FILTER (WHERE top >= g) AS n_reached,
       count(*) FILTER (WHERE top >= g) / count(*) AS survival_rate
FROM t CROSS JOIN range(1, 7) r(g)
WHERE entry_year + g - 1 <= (SELECT max(year) FROM enrolments)
GROUP BY ALL
