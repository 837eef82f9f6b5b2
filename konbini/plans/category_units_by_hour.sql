-- category_units_by_hour: the expected result, stated in SQL over the tables.
SELECT category_name, sale_hour, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
GROUP BY 1, 2
