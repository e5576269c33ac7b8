-- Assignments, distinct classes and schools per staff member and year.
SELECT a.staff_id, a.year, count(*) AS n_assignments, count(DISTINCT a.class) AS n_classes,
       count(DISTINCT a.school_id) AS n_schools,
       a.staff_id IN (SELECT staff_id FROM staff) AS in_staff
FROM assignments a
GROUP BY a.staff_id, a.year
