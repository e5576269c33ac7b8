-- Return cells for every census year present.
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
    FROM e 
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
aw AS (
    SELECT year, class, trim(class_name) AS class_name, coalesce(CAST(age AS VARCHAR), 'N/A') AS age,
           count(*) FILTER (WHERE gender = 'M') AS male,
           count(*) FILTER (WHERE gender = 'F') AS female
    FROM f GROUP BY ALL
),
g5 AS (
    SELECT year, replace(class_name, 'Class', 'Grade') AS label, TRY_CAST(age AS INTEGER) AS a, male, female
    FROM aw WHERE contains(class_name, 'Class ') AND class <= 6
),
g6 AS (
    SELECT year, 'Grade ' || CAST(CAST(trunc(class) AS INTEGER) - 6 AS VARCHAR) AS label,
           TRY_CAST(age AS INTEGER) AS a, male, female
    FROM aw WHERE contains(class_name, 'Class ') AND class >= 7
),
tk AS (SELECT * FROM t ),
c AS (
    SELECT year, 'A2' AS sheet, level AS label,
           (CASE WHEN sector = 'Public' THEN 17 ELSE 18 END) + (CASE WHEN sex = 'M' THEN 0 ELSE 4 END) AS row,
           CAST(NULL AS INTEGER) AS fcol, 1 AS n
    FROM f WHERE gender IS NOT NULL AND level IS NOT NULL
    UNION ALL
    SELECT year, 'A3', level,
           (CASE WHEN age < 2 THEN 17 WHEN age <= 24 THEN 16 + age WHEN age <= 29 THEN 41 ELSE 42 END)
           + (CASE WHEN sex = 'M' THEN 0 ELSE 29 END), NULL, 1
    FROM f WHERE gender IS NOT NULL AND level IS NOT NULL AND age IS NOT NULL
    UNION ALL
    SELECT year, 'A5', label,
           CASE WHEN a IS NULL THEN 40 WHEN a < 4 THEN 17 WHEN a <= 24 THEN 14 + a ELSE 39 END, NULL, male FROM g5 WHERE male > 0
    UNION ALL
    SELECT year, 'A5', label,
           26 + CASE WHEN a IS NULL THEN 40 WHEN a < 4 THEN 17 WHEN a <= 24 THEN 14 + a ELSE 39 END, NULL, female FROM g5 WHERE female > 0
    UNION ALL
    SELECT year, 'A6', label,
           CASE WHEN a IS NULL THEN 34 WHEN a < 10 THEN 17 WHEN a <= 24 THEN 8 + a ELSE 33 END, NULL, male FROM g6 WHERE male > 0
    UNION ALL
    SELECT year, 'A6', label,
           20 + CASE WHEN a IS NULL THEN 34 WHEN a < 10 THEN 17 WHEN a <= 24 THEN 8 + a ELSE 33 END, NULL, female FROM g6 WHERE female > 0
    UNION ALL
    SELECT year, 'A7', broad, 17 + (CASE WHEN sex = 'M' THEN 0 ELSE 1 END),
           CASE WHEN broad = 'ISCED 3' THEN 68
                WHEN broad = 'ISCED 2' THEN 14 + CAST(trunc(class * 3) AS INTEGER) + 9
                ELSE 14 + CAST(trunc(class * 3) AS INTEGER) END, 1
    FROM f WHERE status = 'R' AND broad IS NOT NULL AND gender IS NOT NULL
    UNION ALL
    SELECT year, 'A8', entrant,
           (CASE WHEN age IS NULL THEN 34 WHEN age < 4 THEN 17 WHEN age <= 18 THEN 14 + age ELSE 33 END)
           + (CASE WHEN sex = 'M' THEN 0 ELSE 20 END),
           CASE WHEN entrant = 'PRIMARY' THEN 17 ELSE 23 END, 1
    FROM f WHERE status = 'N' AND entrant IS NOT NULL AND gender IS NOT NULL
    UNION ALL
    SELECT year, 'A10', unnest(CASE level WHEN 'ISCED 24' THEN ['ISCED 24+34', 'ISCED 2']
                   WHEN 'ISCED 34' THEN ['ISCED 24+34', 'ISCED 3']
                   WHEN 'ISCED 25' THEN ['ISCED 25+35', 'ISCED 2']
                   WHEN 'ISCED 35' THEN ['ISCED 25+35', 'ISCED 3']
                   ELSE [level] END),
           (CASE WHEN school_type = 1 THEN 17 ELSE 18 END) + (CASE WHEN gender = 'M' THEN 0 ELSE 4 END), NULL, 1
    FROM tk WHERE gender IN ('M', 'F') AND level IS NOT NULL AND school_type IN (1, 2)
    UNION ALL
    SELECT year, 'A12', unnest(CASE level WHEN 'ISCED 24' THEN ['ISCED 24+34', 'ISCED 2']
                   WHEN 'ISCED 34' THEN ['ISCED 24+34', 'ISCED 3']
                   WHEN 'ISCED 25' THEN ['ISCED 25+35', 'ISCED 2']
                   WHEN 'ISCED 35' THEN ['ISCED 25+35', 'ISCED 3']
                   ELSE [level] END), 17 + (CASE WHEN gender = 'M' THEN 0 ELSE 1 END), NULL, 1
    FROM tk WHERE teaching_qual = 'Y' AND gender IS NOT NULL AND level IS NOT NULL
),
lay AS (SELECT DISTINCT sheet, label, col FROM layout)
SELECT c.year, c.sheet, c.row, coalesce(c.fcol, lay.col) AS col, CAST(sum(c.n) AS BIGINT) AS value
FROM c LEFT JOIN lay ON lay.sheet = c.sheet AND lay.label = c.label
WHERE coalesce(c.fcol, lay.col) IS NOT NULL
GROUP BY ALL
