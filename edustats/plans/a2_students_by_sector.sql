-- Sheet A2 for census year 2014: students by level, sector and sex.
WITH e AS (
    SELECT student_id, year, class, class_name, dob, school_type, school_id, submitted_at,
           NULLIF(upper(trim(gender)), '') AS gender,
           NULLIF(upper(trim(status)), '') AS status
    FROM enrolments
),
f AS (
    SELECT *,
           CASE WHEN class < 1 THEN 'ISCED 02'
              WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN class BETWEEN 7 AND 8 THEN 'ISCED 24'
              WHEN class IN (8.1, 8.2) THEN 'ISCED 25'
              WHEN class IN (10.1, 10.2) THEN 'ISCED 35'
              WHEN class BETWEEN 9 AND 13 THEN 'ISCED 34' END AS level,
           CASE WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN class BETWEEN 7 AND 8 THEN 'ISCED 2'
              WHEN class BETWEEN 9 AND 13 THEN 'ISCED 3' END AS broad,
           CASE WHEN class BETWEEN 1 AND 6 THEN 'PRIMARY'
              WHEN class BETWEEN 7 AND 8 THEN 'LOWER SECONDARY' END AS entrant,
           CASE WHEN class < 1 THEN 'PRESCHOOL'
              WHEN class BETWEEN 1 AND 6 THEN 'PRIMARY'
              WHEN class BETWEEN 7 AND 8 THEN 'LOWER SECONDARY'
              WHEN class BETWEEN 9 AND 13 THEN 'UPPER SECONDARY' END AS stage,
           CASE WHEN gender = 'M' THEN 'M' WHEN gender IS NOT NULL THEN 'F' END AS sex,
           CASE WHEN school_type = 1 THEN 'Public' ELSE 'Private' END AS sector,
           CAST((24 * date_diff('day', CAST(dob AS DATE), make_date(year, 1, 1)) - hour(dob)) // 8766 AS INTEGER) AS age
    FROM e WHERE year = 2014
)
SELECT level, sector, sex, count(*) AS n
FROM f
WHERE gender IS NOT NULL AND level IS NOT NULL
GROUP BY level, sector, sex
