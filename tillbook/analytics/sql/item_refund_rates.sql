WITH pairs AS (
    SELECT DISTINCT item_id, customer_id, status
    FROM user_order_log
    WHERE item_id IS NOT NULL AND customer_id IS NOT NULL
),
items AS (
    SELECT item_id, count(*) AS buyers, count(refunds.status) AS refunding_buyers
    FROM (SELECT * FROM pairs WHERE status = 'shipped') sales
    LEFT JOIN (SELECT * FROM pairs WHERE status = 'refunded') refunds USING (item_id, customer_id)
    GROUP BY item_id
)
SELECT *, refunding_buyers / buyers AS refund_rate,
       refund_rate / nullif(sum(refunding_buyers) OVER () / sum(buyers) OVER (), 0) AS relative_rate
FROM items
