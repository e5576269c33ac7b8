-- Number of pupils per school, class and year beside the median of the school's other years.
WITH latest AS (
    SELECT year, school_id, class FROM (
        SELECT *, row_number() OVER (
            PARTITION BY student_id, year, class
            ORDER BY submitted_at DESC, gender ASC NULLS LAST, status ASC NULLS LAST, dob ASC NULLS LAST,
                     school_type ASC NULLS LAST, school_id ASC NULLS LAST, class_name ASC NULLS LAST) AS version
        FROM enrolments)
    WHERE version = 1 AND school_id IS NOT NULL AND class IS NOT NULL
), counts AS (
    SELECT y.year, c.school_id, c.class, count(l.year) AS n
    FROM (SELECT DISTINCT year FROM enrolments) y
    CROSS JOIN (SELECT DISTINCT school_id, class FROM latest) c
    LEFT JOIN latest l ON l.year = y.year AND l.school_id = c.school_id AND l.class = c.class
    GROUP BY ALL
), expected AS (
    SELECT c.year, c.school_id, c.class, c.n, median(o.n) AS expected
    FROM counts c LEFT JOIN counts o ON o.school_id = c.school_id AND o.class = c.class AND o.year <> c.year
    GROUP BY ALL
), changes AS (
    SELECT *, 2 * (sqrt(n) - sqrt(expected)) AS change FROM expected
), apart AS (
    SELECT *, change - median(change) OVER (PARTITION BY year, class) AS apart FROM changes
), scored AS (
    SELECT *, apart / greatest(median(abs(apart)) OVER (PARTITION BY year, class), 1) AS score FROM apart
)
SELECT year, school_id, class, n, expected, score, abs(score) > 5 AS suspect FROM scored
