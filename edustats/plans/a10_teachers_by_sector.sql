-- Sheet A10 for 2014: teaching assignments by level label, sector and sex.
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
),
k AS (
    SELECT level, CASE WHEN school_type = 1 THEN 'PUBLIC' WHEN school_type = 2 THEN 'PRIVATE' END AS sector, gender AS sex
    FROM t
    WHERE year = 2014 AND gender IN ('M', 'F') AND level IS NOT NULL
      AND (CASE WHEN school_type = 1 THEN 'PUBLIC' WHEN school_type = 2 THEN 'PRIVATE' END) IS NOT NULL
),
x AS (SELECT unnest(CASE level WHEN 'ISCED 24' THEN ['ISCED 24+34', 'ISCED 2']
                   WHEN 'ISCED 34' THEN ['ISCED 24+34', 'ISCED 3']
                   WHEN 'ISCED 25' THEN ['ISCED 25+35', 'ISCED 2']
                   WHEN 'ISCED 35' THEN ['ISCED 25+35', 'ISCED 3']
                   ELSE [level] END) AS label, sector, sex FROM k)
SELECT label, sector, sex, count(*) AS n FROM x GROUP BY ALL
