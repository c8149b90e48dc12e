-- The distinct items of each checkout.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date_time) AS basket, item_id
FROM ${purchases}
WHERE item_id IS NOT NULL
