SELECT week(date_time)::INT AS week_number, count(DISTINCT customer_id) AS refunded_count
FROM user_order_log
WHERE status = 'refunded'
GROUP BY ALL
