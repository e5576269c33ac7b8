-- Every class code in use with its level under each scheme.
WITH cls AS (
    SELECT class FROM enrolments WHERE class IS NOT NULL
    UNION
    SELECT class FROM assignments WHERE class IS NOT NULL
)
SELECT class, CASE WHEN class < 1 THEN 'ISCED 02'
              WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN class BETWEEN 7 AND 8 THEN 'ISCED 24'
              WHEN class IN (8.1, 8.2) THEN 'ISCED 25'
              WHEN class IN (10.1, 10.2) THEN 'ISCED 35'
              WHEN class BETWEEN 9 AND 13 THEN 'ISCED 34' END AS student_level, CASE WHEN class < 1 THEN 'ISCED 02'
              WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN class BETWEEN 7 AND 8 THEN 'ISCED 24'
              WHEN class BETWEEN 8.1 AND 8.2 THEN 'ISCED 25'
              WHEN class BETWEEN 10.1 AND 10.2 THEN 'ISCED 35'
              WHEN class BETWEEN 9 AND 13 THEN 'ISCED 34' END AS teacher_level, CASE WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
              WHEN class BETWEEN 7 AND 8 THEN 'ISCED 2'
              WHEN class BETWEEN 9 AND 13 THEN 'ISCED 3' END AS broad_level,
       CASE WHEN class BETWEEN 1 AND 6 THEN 'PRIMARY'
              WHEN class BETWEEN 7 AND 8 THEN 'LOWER SECONDARY' END AS entrant_level, CASE WHEN class < 1 THEN 'PRESCHOOL'
              WHEN class BETWEEN 1 AND 6 THEN 'PRIMARY'
              WHEN class BETWEEN 7 AND 8 THEN 'LOWER SECONDARY'
              WHEN class BETWEEN 9 AND 13 THEN 'UPPER SECONDARY' END AS stage
FROM cls
