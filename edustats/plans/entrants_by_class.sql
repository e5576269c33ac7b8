-- New entrants of 2015 with a known birth date per class.
WITH e AS (
    SELECT student_id, year, class, class_name, dob, school_type, school_id, submitted_at,
           NULLIF(upper(trim(gender)), '') AS gender,
           NULLIF(upper(trim(status)), '') AS status
    FROM enrolments
)
SELECT class, count(dob) AS n
FROM e WHERE year = 2015 AND status = 'N'
GROUP BY class
ORDER BY class NULLS FIRST
