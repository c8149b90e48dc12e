SELECT * FROM stored_d_city
UNION ALL
SELECT DISTINCT city_id, city_name FROM user_order_log ANTI JOIN stored_d_city USING (city_id) WHERE city_id IS NOT NULL
