-- Rows, distinct students and sexes per school and year.
WITH e AS (
    SELECT student_id, year, class, class_name, dob, school_type, school_id, submitted_at,
           NULLIF(upper(trim(gender)), '') AS gender,
           NULLIF(upper(trim(status)), '') AS status
    FROM enrolments
)
SELECT school_id, year, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
       count(*) FILTER (WHERE gender = 'M') AS male, count(*) FILTER (WHERE gender = 'F') AS female
FROM e GROUP BY ALL
