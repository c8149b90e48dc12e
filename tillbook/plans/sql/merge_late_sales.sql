SELECT strftime(date_time, '%Y%m%d')::INT AS date_id,
       count(*) FILTER (timely) AS rows_before, count(*) FILTER (NOT timely) AS rows_added, count(*) AS rows_after,
       coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue_after
FROM (
    SELECT *, date_time::DATE BETWEEN greatest(load_date, DATE '2024-12-29') AND DATE '2025-01-05' AS timely
    FROM user_order_log
    WHERE status = 'shipped' AND date_time IS NOT NULL
)
GROUP BY ALL
