SELECT event_date AS date_actual, min(load_date) AS load_date
FROM ${staged_dates}
WHERE event_date IS NOT NULL
GROUP BY event_date
