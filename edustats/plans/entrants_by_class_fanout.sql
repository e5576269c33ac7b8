-- Entrant counts of 2015 per class with birth dates joined over all years.
WITH e AS (
    SELECT student_id, year, class, class_name, dob, school_type, school_id, submitted_at,
           NULLIF(upper(trim(gender)), '') AS gender,
           NULLIF(upper(trim(status)), '') AS status
    FROM enrolments
)
SELECT r.class, count(s.dob) AS n
FROM e r LEFT JOIN enrolments s ON s.student_id = r.student_id
WHERE r.year = 2015 AND r.status = 'N'
GROUP BY r.class
ORDER BY r.class NULLS FIRST
