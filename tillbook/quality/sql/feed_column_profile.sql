WITH layouts(feed, names) AS (
    VALUES ('user_order_log', ['uniq_id', 'date_time', 'city_id', 'city_name', 'customer_id', 'first_name', 'last_name',
                               'item_id', 'item_name', 'quantity', 'payment_amount', 'status']),
           ('user_activity_log', ['uniq_id', 'date_time', 'customer_id', 'action_name', 'status']),
           ('customer_research', ['date_id', 'city_id', 'item_id', 'market_quantity', 'market_amount', 'status'])
),
file_columns AS (SELECT feed_files.*, unnest(names) AS column_name FROM feed_files JOIN layouts USING (feed)),
sound AS (
    SELECT file_id,
           COLUMNS(* EXCLUDE (line_id, file_id, feed, kind, load_date, line_text, header, bad_column, reason))::TEXT
    FROM ${parsed_lines}
    WHERE reason IS NULL
),
cells AS (SELECT * FROM sound UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_id)))))
SELECT feed, load_date, column_name, list_position(string_split(header, ','), column_name) AS header_position,
       count(cells.file_id) AS line_count, count(cells.file_id) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM file_columns LEFT JOIN cells USING (file_id, column_name)
GROUP BY ALL
