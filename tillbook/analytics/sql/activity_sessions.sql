WITH actions AS (
    SELECT *, coalesce(date_time > lag(date_time) OVER in_order + INTERVAL 30 MINUTE, true) AS starts_session
    FROM user_activity_log
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY date_time)
),
numbered AS (
    SELECT *, sum(starts_session::INT) OVER (PARTITION BY customer_id ORDER BY date_time) AS session_no FROM actions
),
sessions AS (
    SELECT customer_id, min(date_time) AS session_start, max(date_time) AS session_end,
           count(*) AS action_count, count(*) FILTER (action_name = 'cart') AS cart_count
    FROM numbered
    GROUP BY customer_id, session_no
)
SELECT *, EXISTS (
    SELECT 1 FROM user_order_log orders
    WHERE status = 'shipped' AND orders.customer_id = sessions.customer_id
        AND date_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
) AS converted
FROM sessions
