WITH customers AS (
    SELECT customer_id, first_name, last_name
    FROM stored_d_customer
    WHERE first_name IS NOT NULL OR last_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) = 1
)
SELECT strftime(date_time, '%Y%m%d')::INT AS date_id,
       item_id, (SELECT min(item_name) FROM stored_d_item WHERE item_id = sale.item_id) AS item_name,
       customer_id, customers.first_name, customers.last_name,
       city_id, (SELECT min(city_name) FROM stored_d_city WHERE city_id = sale.city_id) AS city_name,
       quantity, payment_amount
FROM user_order_log sale LEFT JOIN customers USING (customer_id)
WHERE status = 'shipped' AND date_time IS NOT NULL
