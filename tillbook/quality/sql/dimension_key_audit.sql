WITH ordered AS (SELECT dimension_name, key_id, names FROM ${ordered_members} WHERE key_id IS NOT NULL),
stored AS ${stored_members},
unstored AS (SELECT * FROM ordered EXCEPT SELECT * FROM stored)
SELECT dimension_name, key_id, order_rows,
       coalesce(in_store, 0) AS stored_rows, coalesce(new_names, 0) AS unstored_names
FROM (SELECT dimension_name, key_id, count(*) AS order_rows FROM ordered GROUP BY ALL)
LEFT JOIN (SELECT dimension_name, key_id, count(*) AS in_store FROM stored GROUP BY ALL) USING (dimension_name, key_id)
LEFT JOIN (SELECT dimension_name, key_id, count(*) AS new_names FROM unstored GROUP BY ALL)
    USING (dimension_name, key_id)
WHERE stored_rows <> 1 OR unstored_names > 0
