SELECT uniq_id, date_time, item_id, unit_price,
       quantile_disc(unit_price, 0.5) OVER (PARTITION BY item_id) AS median_price
FROM ${priced_orders}
QUALIFY unit_price > 5 * median_price OR 5 * unit_price < median_price
