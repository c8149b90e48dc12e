WITH lags AS (SELECT feed, load_date, (load_date - event_date)::INT AS lag_days FROM ${staged_dates}),
placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed, load_date, lag_days IS NULL ORDER BY lag_days) AS share FROM lags
)
SELECT feed, load_date, lag_days, count(*) AS row_count, if(lag_days IS NULL, NULL, max(share)) AS share_within
FROM placed
GROUP BY feed, load_date, lag_days
