-- Year-to-year outcome of students from their greatest class.
WITH per AS (
    SELECT student_id, year, max(class) AS top FROM enrolments GROUP BY student_id, year
),
yrs AS (SELECT DISTINCT year FROM enrolments)
SELECT p.year, p.top AS from_class,
       CASE WHEN n.student_id IS NULL THEN 'left'
            WHEN n.top IS NULL THEN 'unknown'
            WHEN n.top = p.top THEN 'repeated'
            WHEN n.top > p.top THEN 'promoted'
            ELSE 'demoted' END AS outcome,
       count(*) AS n_students
FROM per p
LEFT JOIN per n ON n.student_id = p.student_id AND n.year = p.year + 1
WHERE p.top IS NOT NULL AND p.year + 1 IN (SELECT year FROM yrs)
GROUP BY ALL
