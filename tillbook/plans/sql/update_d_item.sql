SELECT * FROM stored_d_item
UNION ALL
SELECT DISTINCT item_id, item_name FROM user_order_log ANTI JOIN stored_d_item USING (item_id) WHERE item_id IS NOT NULL
