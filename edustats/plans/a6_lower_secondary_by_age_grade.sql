-- Sheet A6 for 2014: classes from 7 up by renumbered grade, age band and sex.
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
),
aw AS (
    SELECT class, trim(class_name) AS class_name, coalesce(CAST(age AS VARCHAR), 'N/A') AS age,
           count(*) FILTER (WHERE gender = 'M') AS male,
           count(*) FILTER (WHERE gender = 'F') AS female
    FROM f
    GROUP BY ALL
),
g AS (
    SELECT 'Grade ' || CAST(CAST(trunc(class) AS INTEGER) - 6 AS VARCHAR) AS grade,
           TRY_CAST(age AS INTEGER) AS a, male, female
    FROM aw
    WHERE contains(class_name, 'Class ') AND class >= 7
),
l AS (
    SELECT grade, CASE WHEN a IS NULL THEN 'unknown' WHEN a < 10 THEN '<10' WHEN a <= 24 THEN CAST(a AS VARCHAR) ELSE '>24' END AS age_band, 'M' AS sex, male AS n FROM g
    UNION ALL
    SELECT grade, CASE WHEN a IS NULL THEN 'unknown' WHEN a < 10 THEN '<10' WHEN a <= 24 THEN CAST(a AS VARCHAR) ELSE '>24' END AS age_band, 'F' AS sex, female AS n FROM g
)
SELECT grade, age_band, sex, CAST(sum(n) AS BIGINT) AS n
FROM l GROUP BY ALL HAVING sum(n) > 0
