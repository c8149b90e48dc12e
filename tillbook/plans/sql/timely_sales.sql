-- The fact row of every shipped order that was loaded on or before its own date.
SELECT strftime(date_time, '%Y%m%d')::INT AS date_id, item_id, customer_id, city_id, quantity, payment_amount
FROM user_order_log
WHERE status = 'shipped' AND load_date <= date_time::DATE
