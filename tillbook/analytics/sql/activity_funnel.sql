WITH actions AS (
    SELECT customer_id, date_time::DATE AS activity_date, date_time, action_name
    FROM user_activity_log
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
),
steps AS (
    SELECT *,
           action_name = 'cart' AND EXISTS (
               SELECT 1 FROM actions views
               WHERE views.action_name = 'view' AND views.customer_id = actions.customer_id
                   AND views.activity_date = actions.activity_date AND views.date_time <= actions.date_time
           ) AS is_viewed_cart,
           EXISTS (
               SELECT 1 FROM ${purchases} sales
               WHERE sales.customer_id = actions.customer_id
                   AND sale_date = activity_date AND sales.date_time >= actions.date_time
           ) AS precedes_order
    FROM actions
)
SELECT activity_date, count(DISTINCT customer_id) AS visitors,
       count(DISTINCT customer_id) FILTER (action_name = 'view') AS viewers,
       count(DISTINCT customer_id) FILTER (is_viewed_cart) AS cart_users,
       count(DISTINCT customer_id) FILTER (is_viewed_cart AND precedes_order) AS buyers
FROM steps
GROUP BY activity_date
