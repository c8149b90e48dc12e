SELECT * FROM ${timely_sales} WHERE date_id BETWEEN 20241229 AND 20250105
