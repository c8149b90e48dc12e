SELECT DISTINCT customer_id, first_name, last_name,
       max(city_id) OVER (PARTITION BY customer_id, first_name, last_name) AS city_id
FROM user_order_log
