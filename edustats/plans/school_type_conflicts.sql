-- Enrolment rows whose school type differs from their school's.
SELECT e.school_id, e.year, e.school_type AS enrolment_type, sc.school_type, count(*) AS n
FROM enrolments e JOIN schools sc ON sc.school_id = e.school_id
WHERE e.school_type IS DISTINCT FROM sc.school_type
GROUP BY ALL
