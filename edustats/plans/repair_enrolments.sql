-- Enrolments with gaps in sex and birth date filled from the student's other rows.
WITH e AS (
    SELECT * REPLACE (NULLIF(upper(trim(gender, E' \t\n\r')), '') AS gender),
           coalesce(CAST(dob AS DATE) BETWEEN DATE '1901-01-01' AND make_date(year, 1, 1), false) AS ok
    FROM enrolments
),
g AS (
    SELECT student_id, gender FROM e WHERE gender IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, gender) = 1
),
d AS (
    SELECT student_id, dob FROM e WHERE ok
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, dob) = 1
)
SELECT e.student_id, e.year, e.class, e.class_name, coalesce(e.gender, g.gender) AS gender,
       CASE WHEN ok THEN e.dob ELSE d.dob END AS dob, e.status, e.school_type, e.school_id, e.submitted_at,
       e.gender IS NULL AND g.gender IS NOT NULL AS gender_filled, NOT ok AND d.dob IS NOT NULL AS dob_filled
FROM e LEFT JOIN g USING (student_id) LEFT JOIN d USING (student_id)
