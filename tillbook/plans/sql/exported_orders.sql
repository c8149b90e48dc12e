-- The order table after every exported order file is staged.
SELECT uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status, load_date
FROM ${staged_lines}
WHERE feed = 'user_order_log'
