WITH counts(table_name, row_count) AS (
    SELECT 'user_order_log', count(*) FROM user_order_log
    UNION ALL SELECT 'user_activity_log', count(*) FROM user_activity_log
    UNION ALL SELECT 'customer_research', count(*) FROM customer_research
)
SELECT *, row_count = 0 AS is_empty, if(sum(row_count) OVER () = 0, 'snapshot', 'increment') AS next_load FROM counts
