SELECT uniq_id, date_time, customer_id, item_id, city_id, quantity, payment_amount, status, load_date,
       min(load_date) OVER (PARTITION BY uniq_id) AS first_load_date
FROM user_order_log
WHERE uniq_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uniq_id
    ORDER BY load_date DESC, date_time DESC NULLS LAST, status DESC NULLS LAST, payment_amount DESC NULLS LAST,
             quantity DESC NULLS LAST, customer_id DESC NULLS LAST, item_id DESC NULLS LAST, city_id DESC NULLS LAST
) = 1
