-- Cells of sheets A5 and A6 from the schools' own count forms.
WITH a AS (
    SELECT year, class, trim(class_name, E' \t\n\r') AS name, male, female,
           CASE WHEN regexp_full_match(trim(age, E' \t\n\r'), '-?[0-9]{1,4}') THEN CAST(trim(age, E' \t\n\r') AS INTEGER) END AS age
    FROM agewise_returns
),
s AS (
    SELECT year, 'A5' AS sheet, replace(name, 'Class', 'Grade') AS label, male, female, 26 AS female_rows,
           CASE WHEN age IS NULL THEN 40 WHEN age < 4 THEN 17 WHEN age <= 24 THEN 14 + age ELSE 39 END AS r
    FROM a WHERE contains(name, 'Class ') AND class <= 6
    UNION ALL
    SELECT year, 'A6', 'Grade ' || CAST(CAST(floor(class) AS INTEGER) - 6 AS VARCHAR), male, female, 20,
           CASE WHEN age IS NULL THEN 34 WHEN age < 10 THEN 17 WHEN age <= 24 THEN 8 + age ELSE 33 END
    FROM a WHERE contains(name, 'Class ') AND class >= 7
),
u AS (
    SELECT year, sheet, label, r AS "row", male AS n FROM s
    UNION ALL
    SELECT year, sheet, label, r + female_rows, female FROM s
)
SELECT u.year, u.sheet, u."row", l.col, CAST(sum(u.n) AS BIGINT) AS value
FROM u JOIN (SELECT DISTINCT * FROM layout) l ON l.sheet = u.sheet AND l.label = u.label
GROUP BY ALL HAVING sum(u.n) <> 0
