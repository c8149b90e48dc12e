SELECT DISTINCT customer_id, date_time AS cart_time
FROM user_activity_log carts
WHERE action_name = 'cart' AND customer_id IS NOT NULL AND date_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_order_log orders
    WHERE orders.status = 'shipped' AND orders.customer_id = carts.customer_id
        AND orders.date_time BETWEEN carts.date_time AND carts.date_time + INTERVAL 60 MINUTE
)
