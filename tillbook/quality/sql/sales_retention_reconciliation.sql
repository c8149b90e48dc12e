WITH sales AS (
    SELECT week(date_time)::INT AS period_id, coalesce(payment_amount, 0) AS amount, customer_id IS NOT NULL AS known,
           coalesce(date_time::DATE BETWEEN DATE '2024-12-29' AND DATE '2025-01-05', false) AS inside,
           load_date > date_time::DATE AS late
    FROM user_order_log
    WHERE status = 'shipped'
)
SELECT period_id,
       sum(if(inside AND NOT late, amount, 0))::DECIMAL(24, 2) AS sales_revenue,
       sum(if(inside AND NOT late AND NOT known, amount, 0))::DECIMAL(24, 2) AS anonymous_revenue,
       sum(if(inside AND late AND known, amount, 0))::DECIMAL(24, 2) AS late_revenue,
       sum(if(NOT inside AND known, amount, 0))::DECIMAL(24, 2) AS outside_revenue,
       sum(if(known, amount, 0))::DECIMAL(24, 2) AS retention_revenue
FROM sales
GROUP BY period_id
