WITH daily AS (
    SELECT item_id, date_time::DATE AS sale_date, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM user_order_log
    WHERE status = 'shipped' AND date_time IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT today.*,
           sum(if(today.sale_date - past.sale_date < 7, past.revenue, 0))::DECIMAL(24, 2) AS revenue_7d,
           sum(if(today.sale_date - past.sale_date < 7, 0, past.revenue))::DECIMAL(24, 2) AS previous_7d
    FROM daily today
    JOIN daily past ON past.item_id = today.item_id AND today.sale_date - past.sale_date BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT *, if(previous_7d > 0, (revenue_7d - previous_7d)::DOUBLE / previous_7d::DOUBLE, NULL) AS growth FROM spans
