WITH gaps AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start,
           (sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date))::INT AS days
    FROM (SELECT DISTINCT customer_id, sale_date FROM ${purchases})
)
SELECT month_start, count(*) AS gap_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days
FROM gaps
WHERE days IS NOT NULL
GROUP BY month_start
