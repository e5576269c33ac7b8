-- Stored variants of the code columns and their normalised values.
WITH v AS (
    SELECT 'enrolments' AS table_name, 'gender' AS column_name, gender AS raw_value FROM enrolments
    UNION ALL SELECT 'enrolments', 'status', status FROM enrolments
    UNION ALL SELECT 'staff', 'gender', gender FROM staff
    UNION ALL SELECT 'staff', 'teaching_qual', teaching_qual FROM staff
)
SELECT table_name, column_name, raw_value, NULLIF(upper(trim(raw_value)), '') AS normalized, count(*) AS n
FROM v GROUP BY ALL
