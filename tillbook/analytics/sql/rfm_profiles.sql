SELECT customer_id, (DATE '2025-01-05' - max(sale_date))::INT AS recency_days,
       count(DISTINCT sale_date) AS purchase_days, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
FROM ${purchases}
WHERE sale_date <= DATE '2025-01-05'
GROUP BY customer_id
