SELECT uniq_id, date_time, orders.load_date, strftime(date_actual, '%Y%m%d')::INT AS date_id
FROM user_order_log orders
LEFT JOIN ${observed_dates} dates ON date_actual = date_time::DATE AND dates.load_date <= DATE '2024-12-31'
