-- What became of each year's teachers by the next year.
WITH y AS (
    SELECT DISTINCT year FROM assignments WHERE year + 1 IN (SELECT year FROM assignments)
),
p AS (SELECT DISTINCT y.year, staff_id FROM y JOIN assignments a ON a.year IN (y.year, y.year + 1)),
o AS (
    SELECT p.year, p.staff_id,
           CASE WHEN NOT EXISTS (FROM assignments n WHERE n.staff_id = p.staff_id AND n.year = p.year + 1) THEN 'left'
                WHEN NOT EXISTS (FROM assignments n WHERE n.staff_id = p.staff_id AND n.year = p.year) THEN 'joined'
                WHEN EXISTS (FROM assignments n JOIN assignments m ON m.staff_id = n.staff_id AND m.school_id = n.school_id
                             WHERE n.staff_id = p.staff_id AND n.year = p.year AND m.year = p.year + 1) THEN 'stayed'
                ELSE 'moved' END AS outcome
    FROM p
)
SELECT o.year, NULLIF(upper(trim(s.gender, E' \t\n\r')), '') AS gender, outcome, count(DISTINCT o.staff_id) AS n_staff
FROM o LEFT JOIN staff s ON s.staff_id = o.staff_id
GROUP BY ALL
