WITH levels AS (
    SELECT CASE grouping(year_actual, month_actual, city_id)
               WHEN 0 THEN 'city' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
           END AS rollup_level,
           year_actual, month_actual, city_id, count(*) AS order_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM (SELECT *, year(date_time)::INT AS year_actual, month(date_time)::INT AS month_actual FROM user_order_log)
    WHERE status = 'shipped' AND date_time IS NOT NULL
    GROUP BY ROLLUP (year_actual, month_actual, city_id)
)
SELECT rollup_level, year_actual, month_actual, city_id,
       (SELECT min(city_name) FROM stored_d_city stored WHERE stored.city_id = levels.city_id) AS city_name,
       order_rows, units, revenue, buyers
FROM levels
WHERE order_rows > 0
