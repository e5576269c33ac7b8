-- Merged enrolment table as it stood at 2016-01-01 00:00:00.
SELECT student_id, year, class, class_name, gender, dob, status, school_type, school_id, submitted_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY student_id, year, class
        ORDER BY submitted_at DESC, gender ASC NULLS LAST, status ASC NULLS LAST, dob ASC NULLS LAST,
                 school_type ASC NULLS LAST, school_id ASC NULLS LAST, class_name ASC NULLS LAST) AS rn
    FROM enrolments WHERE submitted_at <= TIMESTAMP '2016-01-01 00:00:00'
)
WHERE rn = 1
