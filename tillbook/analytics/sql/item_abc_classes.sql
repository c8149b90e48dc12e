WITH revenues AS (
    SELECT date_trunc('quarter', date_time)::DATE AS quarter_start, item_id,
           sum(payment_amount)::DECIMAL(24, 2) AS revenue
    FROM user_order_log
    WHERE status = 'shipped' AND date_time IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
),
ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY quarter_start ORDER BY revenue DESC, item_id) AS so_far,
           sum(revenue) OVER (PARTITION BY quarter_start) AS whole
    FROM revenues
)
SELECT quarter_start, item_id, revenue, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < whole * 0.8 THEN 'A' WHEN so_far - revenue < whole * 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
