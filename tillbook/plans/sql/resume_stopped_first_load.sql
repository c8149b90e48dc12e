SELECT feed, load_date, count(*) AS row_count, count(*) FILTER (status = 'shipped') AS shipped_rows,
       min(coalesce(date_time::DATE, date_id)) AS first_date, max(coalesce(date_time::DATE, date_id)) AS last_date
FROM ${staged_lines}
WHERE load_date <= DATE '2025-01-06'
GROUP BY ALL
