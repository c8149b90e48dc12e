SELECT * FROM ${timely_sales} WHERE date_id = 20250102
