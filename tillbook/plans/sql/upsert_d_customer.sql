WITH winners AS (
    SELECT customer_id, first_name, last_name, city_id
    FROM (SELECT * FROM user_order_log UNION ALL BY NAME SELECT * FROM stored_d_customer)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY load_date DESC NULLS LAST, date_time DESC NULLS LAST, city_id DESC NULLS LAST,
                 last_name DESC NULLS LAST, first_name DESC NULLS LAST
    ) = 1
),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM stored_d_customer)
SELECT *, 'unchanged' AS change_kind FROM (SELECT * FROM winners INTERSECT SELECT * FROM stored_d_customer)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored_d_customer USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored_d_customer USING (customer_id)
