SELECT customer_id, item_id, week(date_time)::INT AS week_number,
       count(*) AS orders_in_week, sum(payment_amount)::DECIMAL(24, 2) AS weekly_revenue
FROM user_order_log
WHERE status = 'shipped'
GROUP BY ALL
