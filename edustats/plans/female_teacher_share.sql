-- Distinct male and female teachers per teacher level, 2014.
WITH s AS (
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
)
SELECT level, count(DISTINCT staff_id) FILTER (WHERE gender = 'M') AS male,
       count(DISTINCT staff_id) FILTER (WHERE gender = 'F') AS female,
       count(DISTINCT staff_id) FILTER (WHERE gender = 'F')
         / (count(DISTINCT staff_id) FILTER (WHERE gender = 'M')
            + count(DISTINCT staff_id) FILTER (WHERE gender = 'F')) AS female_share
FROM t WHERE year = 2014 AND level IS NOT NULL AND gender IN ('M', 'F')
GROUP BY level
