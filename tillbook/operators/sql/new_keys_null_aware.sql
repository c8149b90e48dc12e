SELECT dimension_name, key_id, count(*) AS order_rows
FROM ${ordered_members}
WHERE CASE dimension_name
    WHEN 'item' THEN key_id NOT IN (SELECT item_id FROM stored_d_item)
    WHEN 'customer' THEN key_id NOT IN (SELECT customer_id FROM stored_d_customer)
    WHEN 'city' THEN key_id NOT IN (SELECT city_id FROM stored_d_city)
END
GROUP BY ALL
