SELECT DISTINCT * FROM user_order_log
WHERE uniq_id IS NOT NULL
QUALIFY load_date = min(load_date) OVER (PARTITION BY uniq_id)
UNION ALL
SELECT * FROM user_order_log WHERE uniq_id IS NULL
