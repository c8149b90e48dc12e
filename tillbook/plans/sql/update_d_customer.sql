SELECT * FROM stored_d_customer
UNION ALL
SELECT * FROM ${customer_max_city} ANTI JOIN stored_d_customer USING (customer_id) WHERE customer_id IS NOT NULL
