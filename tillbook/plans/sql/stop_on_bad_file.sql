WITH files AS (
    SELECT file_id, feed, load_date,
           (load_date, list_position(['user_order_log', 'user_activity_log', 'customer_research'], feed)) AS turn,
           (SELECT 100 * count(reason) > count(*) FROM ${parsed_lines} WHERE file_id = file.file_id) AS is_bad
    FROM feed_files file
),
stopper AS (SELECT * FROM files WHERE is_bad ORDER BY turn LIMIT 1),
staged AS (
    SELECT * FROM ${staged_lines}
    WHERE file_id IN (SELECT file_id FROM files WHERE NOT EXISTS (FROM stopper WHERE stopper.turn <= files.turn))
),
days AS (
    SELECT business_date, NOT EXISTS (FROM stopper WHERE load_date <= business_date) AS finished
    FROM (SELECT DATE '2025-01-05' + step::INT AS business_date FROM range(8) steps(step))
)
SELECT business_date, finished,
       (SELECT feed FROM stopper WHERE load_date = business_date) AS failed_feed,
       (SELECT count(*) FROM staged WHERE load_date = business_date AND feed = 'user_order_log') AS order_rows,
       (SELECT count(*) FROM staged WHERE load_date = business_date AND feed = 'user_activity_log') AS activity_rows,
       (SELECT count(*) FROM staged WHERE load_date = business_date AND feed = 'customer_research') AS research_rows,
       (SELECT count(*) FROM staged
        WHERE finished AND feed = 'user_order_log' AND status = 'shipped'
            AND load_date <= business_date AND date_time::DATE = business_date) AS sales_rows
FROM days
