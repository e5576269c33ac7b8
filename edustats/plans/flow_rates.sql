-- Promotion, repetition and dropout rates per year and class.
WITH per AS (
    SELECT student_id, year, max(class) AS top FROM enrolments GROUP BY student_id, year
),
yrs AS (SELECT DISTINCT year FROM enrolments),
flow AS (
    SELECT p.year, p.top AS from_class,
           CASE WHEN n.student_id IS NULL THEN 'left'
                WHEN n.top IS NULL THEN 'unknown'
                WHEN n.top = p.top THEN 'repeated'
                WHEN n.top > p.top THEN 'promoted'
                ELSE 'demoted' END AS outcome
    FROM per p
    LEFT JOIN per n ON n.student_id = p.student_id AND n.year = p.year + 1
    WHERE p.top IS NOT NULL AND p.year + 1 IN (SELECT year FROM yrs)
)
SELECT year, from_class, count(*) AS n_students,
       count(*) FILTER (WHERE outcome = 'promoted') AS promoted,
       count(*) FILTER (WHERE outcome = 'repeated') AS repeated,
       count(*) FILTER (WHERE outcome = 'demoted') AS demoted,
       count(*) FILTER (WHERE outcome = 'left') AS "left",
       count(*) FILTER (WHERE outcome = 'unknown') AS unknown,
       count(*) FILTER (WHERE outcome = 'promoted') / count(*) AS promotion_rate,
       count(*) FILTER (WHERE outcome = 'repeated') / count(*) AS repetition_rate,
       count(*) FILTER (WHERE outcome = 'left') / count(*) AS dropout_rate
FROM flow GROUP BY year, from_class
