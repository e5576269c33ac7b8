-- Per census year and school: rows, rows submitted three months or more after 1 January of the year, their share and the last arrival.
SELECT year, school_id, count(*) AS n_rows,
       count(*) FILTER (WHERE submitted_at >= CAST(make_date(year, 1, 1) + INTERVAL 3 MONTH AS TIMESTAMP)) AS n_late,
       count(*) FILTER (WHERE submitted_at >= CAST(make_date(year, 1, 1) + INTERVAL 3 MONTH AS TIMESTAMP)) / count(*) AS late_share,
       max(submitted_at) AS last_submitted_at
FROM enrolments
GROUP BY year, school_id
