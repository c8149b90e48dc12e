-- The shipped orders that have a customer and a time.
SELECT *, date_time::DATE AS sale_date, date_trunc('week', date_time)::DATE AS week_start
FROM user_order_log
WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
