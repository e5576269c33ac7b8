-- The enrolments as loaded: codes normalised, class_name trimmed.
SELECT student_id, year, class, trim(class_name) AS class_name,
       NULLIF(upper(trim(gender)), '') AS gender, dob,
       NULLIF(upper(trim(status)), '') AS status, school_type, school_id, submitted_at
FROM enrolments
