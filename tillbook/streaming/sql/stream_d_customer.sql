SELECT customer_id, first_name, last_name, max(city_id) AS city_id, load_date
FROM (
    SELECT * FROM user_order_log ANTI JOIN stored_d_customer USING (customer_id)
    WHERE customer_id IS NOT NULL
    QUALIFY load_date = min(load_date) OVER (PARTITION BY customer_id)
)
GROUP BY ALL
