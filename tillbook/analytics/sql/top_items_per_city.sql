WITH revenues AS (
    SELECT date_trunc('month', date_time)::DATE AS month_start, city_id, item_id,
           coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM user_order_log
    WHERE status = 'shipped' AND date_time IS NOT NULL AND city_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, city_id,
       (row_number() OVER (PARTITION BY month_start, city_id ORDER BY revenue DESC, item_id))::INT AS item_rank,
       item_id, (SELECT min(item_name) FROM stored_d_item stored WHERE stored.item_id = revenues.item_id) AS item_name,
       revenue
FROM revenues
QUALIFY item_rank <= 5
