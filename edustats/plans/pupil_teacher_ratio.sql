-- Enrolment rows per distinct teacher by level, 2014.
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
s AS (
    SELECT staff_id, qual_level, qual_name,
           NULLIF(upper(trim(gender)), '') AS gender,
           NULLIF(upper(trim(teaching_qual)), '') AS teaching_qual
    FROM staff
),
t AS (
    SELECT a.year, a.staff_id, a.school_id, a.class,
           CASE WHEN a.class < 1 THEN 'ISCED 02'
              WHEN a.class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN a.class BETWEEN 7 AND 8 THEN 'ISCED 24'
              WHEN a.class BETWEEN 8.1 AND 8.2 THEN 'ISCED 25'
              WHEN a.class BETWEEN 10.1 AND 10.2 THEN 'ISCED 35'
              WHEN a.class BETWEEN 9 AND 13 THEN 'ISCED 34' END AS level,
           CASE WHEN a.class < 1 THEN 'PRESCHOOL'
              WHEN a.class BETWEEN 1 AND 6 THEN 'PRIMARY'
              WHEN a.class BETWEEN 7 AND 8 THEN 'LOWER SECONDARY'
              WHEN a.class BETWEEN 9 AND 13 THEN 'UPPER SECONDARY' END AS stage,
           s.gender, s.teaching_qual, s.qual_level, s.qual_name,
           sc.school_type, sc.district
    FROM assignments a
    LEFT JOIN s ON s.staff_id = a.staff_id
    LEFT JOIN schools sc ON sc.school_id = a.school_id
),
st AS (SELECT level, count(*) AS students FROM f WHERE level IS NOT NULL GROUP BY level),
te AS (SELECT level, count(DISTINCT staff_id) AS teachers FROM t WHERE year = 2014 AND level IS NOT NULL GROUP BY level)
SELECT coalesce(st.level, te.level) AS level, coalesce(students, 0) AS students,
       coalesce(teachers, 0) AS teachers,
       CASE WHEN coalesce(teachers, 0) > 0 THEN coalesce(students, 0) / teachers END AS ratio
FROM st FULL OUTER JOIN te ON st.level = te.level
