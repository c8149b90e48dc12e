WITH staged AS (SELECT * FROM ${staged_lines} WHERE kind = 'snapshot'),
orders AS (SELECT * FROM staged WHERE feed = 'user_order_log'),
totals(table_name, row_count, amount) AS (
    SELECT 'user_order_log', count(*), coalesce(sum(payment_amount), 0) FROM orders
    UNION ALL SELECT 'user_activity_log', count(*), NULL FROM staged WHERE feed = 'user_activity_log'
    UNION ALL SELECT 'customer_research', count(*), NULL FROM staged WHERE feed = 'customer_research'
    UNION ALL SELECT 'd_calendar', count(DISTINCT coalesce(date_time::DATE, date_id)), NULL FROM staged
    UNION ALL SELECT 'd_item', count(DISTINCT (item_id, item_name)), NULL FROM orders WHERE item_id IS NOT NULL
    UNION ALL SELECT 'd_city', count(DISTINCT (city_id, city_name)), NULL FROM orders WHERE city_id IS NOT NULL
    UNION ALL SELECT 'd_customer', count(DISTINCT (customer_id, first_name, last_name)), NULL
              FROM orders WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'f_sales', count(*), coalesce(sum(payment_amount), 0)
              FROM orders WHERE status = 'shipped' AND date_time::DATE = DATE '2025-01-05'
    UNION ALL SELECT 'f_customer_retention', count(DISTINCT (week(date_time), item_id)),
                     coalesce(sum(payment_amount), 0)
              FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL
)
SELECT table_name, row_count, amount::DECIMAL(24, 2) AS amount FROM totals
