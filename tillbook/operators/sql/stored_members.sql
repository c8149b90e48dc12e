-- Every row of the three stored dimensions, as an id and a list of names.
SELECT 'item' AS dimension_name, item_id AS key_id, [item_name] AS names FROM stored_d_item
UNION ALL SELECT 'customer', customer_id, [first_name, last_name] FROM stored_d_customer
UNION ALL SELECT 'city', city_id, [city_name] FROM stored_d_city
