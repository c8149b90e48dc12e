WITH votes AS (
    SELECT item_id, date_time::DATE AS valid_from, item_name, count(*) AS order_rows
    FROM user_order_log
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY item_id, valid_from ORDER BY order_rows DESC, item_name) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY item_name IS DISTINCT FROM lag(item_name) OVER (PARTITION BY item_id ORDER BY valid_from)
)
SELECT item_id, (row_number() OVER versions)::INT AS version_no, item_name, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY item_id ORDER BY valid_from)
