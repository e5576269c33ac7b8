-- Rows and distinct students for every combination of four columns, with all subtotals.
WITH e AS (
    SELECT e.year, e.student_id,
           CASE WHEN class < 1 THEN 'ISCED 02' WHEN class BETWEEN 1 AND 6 THEN 'ISCED 1'
                WHEN class BETWEEN 7 AND 8 THEN 'ISCED 24' WHEN class IN (8.1, 8.2) THEN 'ISCED 25'
                WHEN class IN (10.1, 10.2) THEN 'ISCED 35' WHEN class BETWEEN 9 AND 13 THEN 'ISCED 34' END AS level,
           CASE WHEN e.school_type = 1 THEN 'Public' ELSE 'Private' END AS sector,
           CASE WHEN upper(trim(gender, E' \t\n\r')) = 'M' THEN 'M' ELSE 'F' END AS sex, s.district
    FROM enrolments e LEFT JOIN schools s ON s.school_id = e.school_id
    WHERE trim(gender, E' \t\n\r') <> ''
)
SELECT year, CASE WHEN grouping(level) = 1 THEN 'ALL' ELSE level END AS level,
       CASE WHEN grouping(sector) = 1 THEN 'ALL' ELSE sector END AS sector,
       CASE WHEN grouping(sex) = 1 THEN 'ALL' ELSE sex END AS sex,
       CASE WHEN grouping(district) = 1 THEN 'ALL' ELSE district END AS district,
       count(*) AS n_rows, count(DISTINCT student_id) AS n_students
FROM e WHERE level IS NOT NULL
GROUP BY year, CUBE (level, sector, sex, district)
