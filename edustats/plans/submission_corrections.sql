-- Field by field, what each later version of an enrolment changed.
WITH v AS (
    SELECT * FROM enrolments
    QUALIFY row_number() OVER (PARTITION BY student_id, year, class, submitted_at
        ORDER BY gender NULLS LAST, status NULLS LAST, dob NULLS LAST, school_type NULLS LAST,
                 school_id NULLS LAST, class_name NULLS LAST) = 1
),
f AS (
    SELECT student_id, year, class, submitted_at, unnest([
        {'field': 'class_name', 'v': NULLIF(trim(class_name, E' \t\n\r'), '')},
        {'field': 'gender', 'v': NULLIF(upper(trim(gender, E' \t\n\r')), '')},
        {'field': 'dob', 'v': strftime(dob, '%Y-%m-%d %H:%M:%S')},
        {'field': 'status', 'v': NULLIF(upper(trim(status, E' \t\n\r')), '')},
        {'field': 'school_type', 'v': CAST(school_type AS VARCHAR)},
        {'field': 'school_id', 'v': CAST(school_id AS VARCHAR)}], recursive := true)
    FROM v
),
p AS (
    SELECT *, lag(v) OVER w AS old, row_number() OVER w AS version FROM f
    WINDOW w AS (PARTITION BY student_id, year, class, field ORDER BY submitted_at)
)
SELECT student_id, year, class, submitted_at, field, old AS old_value, v AS new_value
FROM p WHERE version > 1 AND old IS DISTINCT FROM v
