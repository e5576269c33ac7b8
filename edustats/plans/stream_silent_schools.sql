-- Pauses of more than 720 hours in a school's submissions for a census year.
WITH sent AS (
    SELECT school_id, year, submitted_at AS silent_since,
           lead(submitted_at) OVER (PARTITION BY school_id, year ORDER BY submitted_at) AS resumed_at
    FROM (SELECT DISTINCT school_id, year, submitted_at FROM enrolments WHERE school_id IS NOT NULL)
)
SELECT school_id, year, silent_since, resumed_at
FROM sent
WHERE coalesce(resumed_at, (SELECT max(submitted_at) FROM enrolments)) > silent_since + INTERVAL 720 HOUR
