WITH first_load AS (SELECT * FROM user_order_log WHERE load_date <= DATE '2024-12-29'),
published AS (WITH user_order_log AS (SELECT * FROM first_load) SELECT * FROM ${f_customer_retention})
SELECT published.period_id, published.item_id,
       published.new_customers_count AS new_before, latest.new_customers_count AS new_after,
       published.returning_customers_count AS returning_before, latest.returning_customers_count AS returning_after
FROM published
JOIN ${f_customer_retention} latest
    ON latest.period_id IS NOT DISTINCT FROM published.period_id
    AND latest.item_id IS NOT DISTINCT FROM published.item_id
WHERE new_before <> new_after OR returning_before <> returning_after
