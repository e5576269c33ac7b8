-- Assignment rows failing validation with the first failing reason.
WITH r AS (
    SELECT staff_id, school_id, class, year,
           CASE WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff'
                WHEN school_id IS NULL OR school_id NOT IN (SELECT school_id FROM schools) THEN 'unknown_school'
                WHEN class IS NULL OR class NOT IN (SELECT class FROM class_levels) THEN 'bad_class' END AS reason
    FROM assignments
)
SELECT * FROM r WHERE reason IS NOT NULL
