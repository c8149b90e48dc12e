WITH own AS (
    SELECT date_trunc('month', date_time)::DATE AS month_start, item_id,
           coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS own_revenue
    FROM user_order_log
    WHERE status = 'shipped' AND date_time IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
),
market AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, item_id,
           coalesce(sum(market_amount), 0)::DECIMAL(24, 2) AS market_revenue
    FROM customer_research
    WHERE date_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(own_revenue + market_revenue > 0, own_revenue::DOUBLE / (own_revenue + market_revenue)::DOUBLE, NULL)
              AS own_share
FROM own FULL JOIN market USING (month_start, item_id)
