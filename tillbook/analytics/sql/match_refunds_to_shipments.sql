SELECT refund.uniq_id AS refund_uniq_id, refund.customer_id, refund.item_id, refund.date_time AS refund_time,
       shipment.uniq_id AS shipment_uniq_id, shipment.date_time AS shipment_time,
       (refund.date_time::DATE - shipment.date_time::DATE)::INT AS days_between
FROM user_order_log refund
LEFT JOIN LATERAL (
    SELECT uniq_id, date_time
    FROM user_order_log
    WHERE status = 'shipped' AND customer_id = refund.customer_id AND item_id = refund.item_id
        AND date_time <= refund.date_time
    ORDER BY date_time DESC, uniq_id NULLS LAST
    LIMIT 1
) shipment ON true
WHERE refund.status = 'refunded'
