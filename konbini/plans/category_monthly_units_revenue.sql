-- category_monthly_units_revenue: the expected result, stated in SQL over the tables.
SELECT category_name, sale_year || sale_month AS year_month, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
FROM pos_lines
GROUP BY 1, 2
