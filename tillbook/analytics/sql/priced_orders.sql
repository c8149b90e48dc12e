-- Shipped orders with a unit price, taken to the nearest cent with halves going up.
SELECT *, ((cents // quantity + (2 * (cents % quantity) >= quantity)::INT) * 0.01)::DECIMAL(14, 2) AS unit_price
FROM (SELECT *, (payment_amount * 100)::BIGINT AS cents FROM user_order_log)
WHERE status = 'shipped' AND item_id IS NOT NULL AND quantity > 0 AND payment_amount > 0
