SELECT uniq_id, date_time, customer_id, action_name, status, load_date
FROM ${staged_lines}
WHERE feed = 'user_activity_log'
