WITH counts AS (SELECT feed, load_date, count(*) AS row_count FROM ${staged_dates} GROUP BY ALL),
span AS (SELECT min(load_date) AS first_day, greatest(max(load_date), DATE '2025-01-05') AS last_day FROM counts),
days AS (SELECT first_day + unnest(generate_series(1, last_day - first_day))::INT AS load_date FROM span),
slots AS (SELECT unnest(['user_order_log', 'user_activity_log', 'customer_research']) AS feed, load_date FROM days),
loads AS (
    SELECT feed, load_date, coalesce(row_count, 0) AS row_count FROM slots LEFT JOIN counts USING (feed, load_date)
),
compared AS (
    SELECT *,
           (SELECT median(nullif(row_count, 0)) FROM loads earlier
            WHERE earlier.feed = loads.feed AND loads.load_date - earlier.load_date BETWEEN 1 AND 7) AS usual_rows
    FROM loads
)
SELECT *, coalesce(row_count >= usual_rows * 1.5 OR row_count * 1.5 <= usual_rows, row_count = 0) AS is_unusual
FROM compared
