-- Rows and first and last arrival per school and year.
SELECT school_id, year, count(*) AS n_rows, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at
FROM enrolments GROUP BY ALL
