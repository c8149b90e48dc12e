SELECT date_trunc('hour', date_time) AS hour_start, city_id,
       count(*) FILTER (status = 'shipped') AS shipped_rows, count(*) FILTER (status = 'refunded') AS refunded_rows,
       coalesce(sum(payment_amount) FILTER (status = 'shipped'), 0)::DECIMAL(24, 2) AS revenue
FROM user_order_log
WHERE status IN ('shipped', 'refunded') AND date_time IS NOT NULL
GROUP BY ALL
