WITH all_rows AS (
    SELECT 'user_order_log' AS table_name, customer_id, date_time, first_name, last_name FROM user_order_log
    UNION ALL SELECT 'user_activity_log', customer_id, date_time, NULL, NULL FROM user_activity_log
    UNION ALL SELECT 'd_customer', customer_id, NULL, first_name, last_name FROM stored_d_customer
    UNION ALL SELECT 'f_sales', customer_id, NULL, NULL, NULL FROM stored_f_sales
),
marked AS (
    SELECT *,
           customer_id IS NOT NULL
               AND coalesce(max(date_time) OVER (PARTITION BY customer_id) < TIMESTAMP '2024-01-06', true) AS is_erased
    FROM all_rows
)
SELECT table_name,
       count(is_erased) AS rows_before,
       count(*) FILTER (is_erased) AS rows_erased,
       rows_before - if(table_name = 'd_customer', rows_erased, 0) AS rows_after,
       count(DISTINCT customer_id) FILTER (NOT is_erased) AS customers_after,
       count(coalesce(first_name, last_name)) FILTER (NOT is_erased) AS named_rows_after
FROM (VALUES ('user_order_log'), ('user_activity_log'), ('d_customer'), ('f_sales')) names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
