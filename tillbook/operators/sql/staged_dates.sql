-- The date of every staged row, null if it has none.
SELECT 'user_order_log' AS feed, load_date, date_time::DATE AS event_date FROM user_order_log
UNION ALL SELECT 'user_activity_log', load_date, date_time::DATE FROM user_activity_log
UNION ALL SELECT 'customer_research', load_date, date_id FROM customer_research
