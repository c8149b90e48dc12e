WITH sales AS (SELECT DISTINCT customer_id, sale_date FROM ${purchases})
SELECT days.sale_date,
       count(DISTINCT customer_id) FILTER (days.sale_date = sales.sale_date) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (days.sale_date - sales.sale_date < 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_28d
FROM (SELECT DISTINCT sale_date FROM sales) days
JOIN sales ON sales.sale_date BETWEEN days.sale_date - 27 AND days.sale_date
GROUP BY days.sale_date
