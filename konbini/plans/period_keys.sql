-- period_keys: the expected result, stated in SQL over the tables.
SELECT sale_year, sale_month, sale_day, sale_year || sale_month AS year_month, sale_year || sale_month || sale_day AS sale_date
FROM pos_lines
