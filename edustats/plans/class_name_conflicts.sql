-- (class, class_name) counts of classes recorded under several names.
WITH p AS (
    SELECT class, class_name, count(*) AS n FROM enrolments WHERE class IS NOT NULL GROUP BY ALL
)
SELECT class, class_name, n FROM p
WHERE class IN (SELECT class FROM p GROUP BY class HAVING count(*) > 1)
