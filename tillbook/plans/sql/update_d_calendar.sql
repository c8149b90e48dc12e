SELECT strftime(d, '%Y%m%d')::INT AS date_id,
       d AS date_actual,
       (d - DATE '1970-01-01') * 86400 AS epoch,
       coalesce(MAP {1: 'st', 2: 'nd', 3: 'rd', 21: 'st', 22: 'nd', 23: 'rd', 31: 'st'}[day(d)], 'th') AS day_suffix,
       dayname(d) AS day_name,
       isodow(d)::INT AS day_of_week,
       day(d)::INT AS day_of_month,
       (d - make_date(year(d), quarter(d) * 3 - 2, 1) + 1)::INT AS day_of_quarter,
       dayofyear(d)::INT AS day_of_year,
       ((day(d) + 6) // 7)::INT AS week_of_month,
       week(d)::INT AS week_of_year,
       strftime(d, '%G-W%V') AS week_of_year_iso,
       month(d)::INT AS month_actual,
       monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_abbreviated,
       quarter(d)::INT AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       year(d)::INT AS year_actual,
       d + (1 - isodow(d))::INT AS first_day_of_week,
       d + (7 - isodow(d))::INT AS last_day_of_week,
       make_date(year(d), month(d), 1) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       make_date(year(d), quarter(d) * 3 - 2, 1) AS first_day_of_quarter,
       last_day(make_date(year(d), quarter(d) * 3, 1)) AS last_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy,
       strftime(d, '%m%d%Y') AS mmddyyyy,
       isodow(d) > 5 AS weekend_indr
FROM (SELECT date_actual AS d FROM ${observed_dates})
