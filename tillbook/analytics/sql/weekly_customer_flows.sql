WITH active AS (
    SELECT DISTINCT customer_id, week_start, week_start = min(week_start) OVER (PARTITION BY customer_id) AS is_first
    FROM ${purchases}
),
carried AS (SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM active)
SELECT week_start, count(is_first) AS active_customers, count(*) FILTER (is_first) AS first_time,
       count(is_first) FILTER (was_active) AS retained,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS resumed,
       count(*) FILTER (is_first IS NULL) AS lapsed
FROM active FULL JOIN carried USING (customer_id, week_start)
GROUP BY week_start
