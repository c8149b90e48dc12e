WITH periods AS (
    SELECT customer_id, item_id, status = 'shipped' AS is_sale, coalesce(payment_amount, 0) AS amount,
           unnest(['weekly', 'monthly']) AS period_name,
           unnest([strftime(date_time, '%G%V'), strftime(date_time, '%Y%m')])::INT AS period_id
    FROM user_order_log
    WHERE status IN ('shipped', 'refunded') AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
classed AS (
    SELECT *, count(*) FILTER (is_sale) OVER (PARTITION BY period_name, period_id, customer_id) AS sales FROM periods
)
SELECT period_name, period_id, item_id,
       count(DISTINCT customer_id) FILTER (is_sale AND sales = 1) AS new_customers_count,
       count(DISTINCT customer_id) FILTER (is_sale AND sales > 1) AS returning_customers_count,
       count(DISTINCT customer_id) FILTER (NOT is_sale) AS refunded_customer_count,
       sum(if(is_sale AND sales = 1, amount, 0))::DECIMAL(24, 2) AS new_customers_revenue,
       sum(if(is_sale AND sales > 1, amount, 0))::DECIMAL(24, 2) AS returning_customers_revenue,
       count(*) FILTER (NOT is_sale) AS customers_refunded
FROM classed
GROUP BY ALL
