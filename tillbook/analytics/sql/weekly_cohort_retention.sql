WITH sales AS (SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS cohort_week FROM ${purchases}),
sized AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM sales)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention_rate,
       coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
FROM sized
GROUP BY cohort_week, weeks_since, cohort_size
