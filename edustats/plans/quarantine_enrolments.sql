-- Enrolment rows failing validation with the first failing reason.
WITH e AS (
    SELECT *, NULLIF(upper(trim(gender)), '') AS g, NULLIF(upper(trim(status)), '') AS s FROM enrolments
),
r AS (
    SELECT student_id, year, class, submitted_at,
           CASE WHEN class IS NULL OR class NOT IN (SELECT class FROM class_levels) THEN 'bad_class'
                WHEN g IS NULL OR g NOT IN ('M', 'F', 'U') THEN 'bad_gender'
                WHEN s IS NULL OR s NOT IN ('N', 'R', 'C') THEN 'bad_status'
                WHEN dob IS NULL OR CAST(dob AS DATE) > make_date(year, 1, 1)
                     OR dob < TIMESTAMP '1901-01-01 00:00:00' THEN 'bad_dob' END AS reason
    FROM e
)
SELECT * FROM r WHERE reason IS NOT NULL
