-- Rows, distinct rows and extra copies per fact table.
SELECT 'enrolments' AS table_name, (SELECT count(*) FROM enrolments) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM enrolments)) AS n_distinct,
       (SELECT count(*) FROM enrolments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrolments)) AS n_extra
UNION ALL
SELECT 'assignments', (SELECT count(*) FROM assignments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments)),
       (SELECT count(*) FROM assignments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments))
