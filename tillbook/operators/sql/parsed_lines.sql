-- Every exported line with its typed fields, and why it is damaged if it is.
WITH lines AS (
    SELECT line_id, file_id, feed, kind, load_date, line_text,
           string_split(header, ',') AS header,
           regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM feed_lines JOIN feed_files USING (file_id)
),
cells AS (
    SELECT line_id, generate_subscripts(header, 1) AS place, unnest(header) AS name, unnest(fields) AS field
    FROM lines
    WHERE well_quoted AND len(fields) = len(header)
),
unwrapped AS (
    SELECT *, CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text FROM cells
),
filled AS (
    SELECT *,
           CASE
               WHEN name IN ('city_id', 'customer_id', 'item_id', 'quantity', 'market_quantity')
                   THEN regexp_full_match(text, '-?[0-9]+(\.0)?')
                       AND try_cast(split_part(text, '.', 1) AS BIGINT) IS NOT NULL
               WHEN name IN ('payment_amount', 'market_amount')
                   THEN regexp_full_match(text, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
               WHEN name IN ('date_time', 'date_id')
                   THEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                       AND text NOT LIKE '0000%' AND try_cast(text[:10] AS DATE) IS NOT NULL
               ELSE true
           END AS in_form
    FROM unwrapped
    WHERE text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                       '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
records AS (
    SELECT line_id,
           arg_min(name, place) FILTER (NOT in_form) AS bad_column,
           map_from_entries(list((name, text)) FILTER (in_form)) AS record
    FROM filled
    GROUP BY line_id
)
SELECT line_id, file_id, feed, kind, load_date, line_text, header, bad_column,
       CASE
           WHEN NOT well_quoted OR len(fields) <> len(header) THEN 'layout'
           WHEN bad_column IS NOT NULL THEN 'value'
       END AS reason,
       record['uniq_id'] AS uniq_id,
       record['date_time']::TIMESTAMP AS date_time,
       split_part(record['city_id'], '.', 1)::BIGINT AS city_id,
       record['city_name'] AS city_name,
       split_part(record['customer_id'], '.', 1)::BIGINT AS customer_id,
       record['first_name'] AS first_name,
       record['last_name'] AS last_name,
       split_part(record['item_id'], '.', 1)::BIGINT AS item_id,
       record['item_name'] AS item_name,
       split_part(record['quantity'], '.', 1)::BIGINT AS quantity,
       record['payment_amount']::DECIMAL(14, 2) AS payment_amount,
       record['status'] AS status,
       record['action_name'] AS action_name,
       record['date_id']::TIMESTAMP::DATE AS date_id,
       split_part(record['market_quantity'], '.', 1)::BIGINT AS market_quantity,
       record['market_amount']::DECIMAL(14, 2) AS market_amount
FROM lines LEFT JOIN records USING (line_id)
