WITH stored AS ${stored_members},
added AS (
    SELECT DISTINCT dimension_name, key_id, names
    FROM ${ordered_members} ANTI JOIN stored USING (dimension_name, key_id)
    WHERE key_id IS NOT NULL AND load_date <= DATE '2025-01-02'
),
totals(table_name, rows_before, rows_added, amount) AS (
    SELECT 'd_calendar', 0, count(*), NULL FROM ${observed_dates} WHERE load_date <= DATE '2025-01-02'
    UNION ALL SELECT 'd_' || name,
                     (SELECT count(*) FROM stored WHERE dimension_name = name),
                     (SELECT count(*) FROM added WHERE dimension_name = name),
                     NULL
              FROM (VALUES ('item'), ('customer'), ('city')) dimensions(name)
    UNION ALL SELECT 'f_sales', 0, count(*), coalesce(sum(payment_amount), 0) FROM ${update_f_sales}
    UNION ALL SELECT 'f_customer_retention', 0, count(DISTINCT (week(date_time), item_id)),
                     coalesce(sum(payment_amount), 0)
              FROM user_order_log
              WHERE status = 'shipped' AND customer_id IS NOT NULL AND load_date <= DATE '2025-01-02'
)
SELECT table_name, rows_before, rows_before + rows_added AS rows_after, amount::DECIMAL(24, 2) AS amount FROM totals
