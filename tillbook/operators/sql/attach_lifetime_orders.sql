SELECT * FROM ${weekly_customer_item_sales} JOIN ${customer_lifetime_orders} USING (customer_id)
