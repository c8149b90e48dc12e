WITH all_orders AS (
    SELECT * FROM user_order_log WHERE load_date <> DATE '2025-01-06'
    UNION ALL BY NAME
    SELECT * FROM ${exported_orders}
    WHERE load_date = if(EXISTS (FROM ${staged_dates}), DATE '2025-01-06', DATE '2025-01-05')
),
user_order_log AS (SELECT * FROM all_orders)
SELECT * FROM ${f_customer_retention}
