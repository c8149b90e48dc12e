-- Marts that were just built fail no check, so this states how many keys each check must look at.
WITH visible AS (SELECT * FROM user_order_log WHERE load_date <= DATE '2025-01-05'),
checks(table_name, checked) AS (
    SELECT 'd_calendar', count(*) FROM ${observed_dates} WHERE load_date <= DATE '2025-01-05'
    UNION ALL SELECT 'd_item', count(DISTINCT item_id) FROM visible
    UNION ALL SELECT 'd_customer', count(DISTINCT customer_id) FROM visible
    UNION ALL SELECT 'd_city', count(DISTINCT city_id) FROM visible
    UNION ALL SELECT 'f_sales', count(DISTINCT date_time::DATE) FROM visible
              WHERE status = 'shipped' AND date_time::DATE BETWEEN DATE '2024-12-29' AND DATE '2025-01-05'
    UNION ALL SELECT 'f_customer_retention', count(DISTINCT (weekofyear(date_time), item_id)) FROM visible
              WHERE status = 'shipped' AND customer_id IS NOT NULL
)
SELECT *, 0::BIGINT AS failed FROM checks
