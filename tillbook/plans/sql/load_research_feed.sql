SELECT date_id, city_id, item_id, market_quantity, market_amount, status, load_date
FROM ${staged_lines}
WHERE feed = 'customer_research'
