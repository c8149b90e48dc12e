WITH versions AS (
    SELECT *,
           uniq_id IS NULL OR 1 = row_number() OVER (
               PARTITION BY uniq_id
               ORDER BY load_date DESC, date_time DESC NULLS LAST, status DESC NULLS LAST,
                        payment_amount DESC NULLS LAST
           ) AS is_current
    FROM user_order_log
)
SELECT date_trunc('month', date_time)::DATE AS month_start,
       count(*) AS shipped_rows,
       coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue,
       count(*) FILTER (NOT is_current) AS surplus_rows,
       coalesce(sum(payment_amount) FILTER (NOT is_current), 0)::DECIMAL(24, 2) AS surplus_revenue
FROM versions
WHERE status = 'shipped'
GROUP BY month_start
