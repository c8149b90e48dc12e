SELECT *, shipped_quantity - refunded_quantity AS net_quantity,
       (shipped_amount - refunded_amount)::DECIMAL(24, 2) AS net_amount
FROM (
    SELECT strftime(date_time, '%Y%m%d')::INT AS date_id, item_id,
           coalesce(sum(quantity) FILTER (status = 'shipped'), 0)::BIGINT AS shipped_quantity,
           coalesce(sum(payment_amount) FILTER (status = 'shipped'), 0)::DECIMAL(24, 2) AS shipped_amount,
           coalesce(sum(abs(quantity)) FILTER (status = 'refunded'), 0)::BIGINT AS refunded_quantity,
           coalesce(sum(abs(payment_amount)) FILTER (status = 'refunded'), 0)::DECIMAL(24, 2) AS refunded_amount
    FROM user_order_log
    WHERE status IN ('shipped', 'refunded') AND date_time IS NOT NULL
    GROUP BY ALL
)
