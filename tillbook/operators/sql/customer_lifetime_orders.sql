SELECT customer_id, count(*) AS total_orders, if(count(*) = 1, 'new', 'returning') AS customer_type
FROM user_order_log
WHERE status = 'shipped' AND customer_id IS NOT NULL
GROUP BY customer_id
