-- rice_ball_revenue_by_date: the expected result, stated in SQL over the tables.
SELECT sale_year || sale_month || sale_day AS sale_date, CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
FROM pos_lines
WHERE category_name = 'おにぎり・おむすび'
GROUP BY 1
