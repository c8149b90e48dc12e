SELECT * FROM user_order_log WHERE load_date <> DATE '2025-01-09'
UNION ALL BY NAME
SELECT * FROM ${exported_orders} WHERE load_date = DATE '2025-01-09'
