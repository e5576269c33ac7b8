-- Distinct enrolment rows.
SELECT DISTINCT * FROM enrolments
