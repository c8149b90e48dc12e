WITH RECURSIVE records AS (SELECT DISTINCT uniq_id, customer_id FROM user_order_log WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id AS source, b.customer_id AS target FROM records a JOIN records b USING (uniq_id)
),
reached(customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM records
    UNION
    SELECT customer_id, target FROM reached JOIN links ON source = other_id
)
SELECT customer_id, min(other_id) AS account_id, count(*) AS account_size FROM reached GROUP BY customer_id
