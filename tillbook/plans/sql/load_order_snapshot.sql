SELECT * FROM ${exported_orders} WHERE load_date = DATE '2025-01-05'
