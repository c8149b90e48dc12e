-- The item, customer and city of every order row, each as an id and a list of names.
SELECT 'item' AS dimension_name, item_id AS key_id, [item_name] AS names, load_date FROM user_order_log
UNION ALL SELECT 'customer', customer_id, [first_name, last_name], load_date FROM user_order_log
UNION ALL SELECT 'city', city_id, [city_name], load_date FROM user_order_log
