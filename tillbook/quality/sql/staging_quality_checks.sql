SELECT load_date, count(*) AS row_count,
       count(*) FILTER (city_id IS NULL OR customer_id IS NULL OR item_id IS NULL) AS missing_key,
       count(*) - count(date_time) AS missing_time,
       count(*) - count(*) FILTER (status IN ('shipped', 'refunded')) AS unknown_status,
       count(*) - count(*) FILTER (quantity > 0) AS bad_quantity,
       count(*) - count(*) FILTER (payment_amount >= 0) AS bad_amount,
       count(*) - count(DISTINCT whole_row) AS surplus_copies
FROM user_order_log whole_row
GROUP BY load_date
