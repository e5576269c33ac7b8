-- One record per student with its years and sorted class path.
SELECT student_id, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       list_sort(list_distinct(list_filter(
           list(CASE WHEN class IS NOT NULL THEN {'year': year, 'class': class} END),
           lambda x: x IS NOT NULL))) AS path
FROM enrolments GROUP BY student_id
