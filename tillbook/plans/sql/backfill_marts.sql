WITH days AS (SELECT DATE '2024-12-29' + step::INT AS business_date FROM range(8) steps(step)),
sightings AS (
    SELECT DISTINCT dimension_name, key_id, names, greatest(load_date, DATE '2024-12-29') AS seen_on
    FROM ${ordered_members}
    WHERE key_id IS NOT NULL
),
additions(business_date, table_name, amount) AS (
    SELECT greatest(load_date, DATE '2024-12-29'), 'd_calendar', NULL FROM ${observed_dates}
    UNION ALL SELECT seen_on, 'd_' || dimension_name, NULL
              FROM sightings QUALIFY seen_on = min(seen_on) OVER (PARTITION BY dimension_name, key_id)
    UNION ALL SELECT strptime(date_id::TEXT, '%Y%m%d')::DATE, 'f_sales', payment_amount FROM ${timely_sales}
),
slots AS (
    SELECT business_date, unnest(['d_calendar', 'd_item', 'd_city', 'd_customer', 'f_sales']) AS table_name FROM days
)
SELECT slots.business_date, slots.table_name, count(additions.table_name) AS rows_added,
       if(slots.table_name = 'f_sales', coalesce(sum(amount), 0), NULL)::DECIMAL(24, 2) AS amount
FROM slots LEFT JOIN additions USING (business_date, table_name)
GROUP BY slots.business_date, slots.table_name
