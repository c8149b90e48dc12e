SELECT item_id, count(*) AS order_rows, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM ${priced_orders}
WHERE unit_price > 0
GROUP BY item_id
HAVING count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
