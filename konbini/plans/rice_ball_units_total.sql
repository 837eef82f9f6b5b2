-- rice_ball_units_total: the expected result, stated in SQL over the tables.
SELECT 'onigiri' AS label, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
WHERE category_name = 'おにぎり・おむすび'
GROUP BY 1
