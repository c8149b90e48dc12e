WITH sound AS (
    SELECT line_id, file_id, feed, load_date, uniq_id,
           (date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
            quantity, payment_amount, status, action_name) AS content
    FROM ${parsed_lines}
    WHERE reason IS NULL AND list_contains(header, 'uniq_id')
)
SELECT line_id, feed, load_date, uniq_id, first(line_id) OVER record AS kept_line_id,
       content IS DISTINCT FROM first(content) OVER record AS differs
FROM sound
WINDOW record AS (PARTITION BY file_id, uniq_id ORDER BY line_id)
QUALIFY line_id <> kept_line_id
