WITH user_order_log AS ${exported_orders}
SELECT * FROM ${timely_sales} WHERE date_id BETWEEN 20250105 AND 20250112
