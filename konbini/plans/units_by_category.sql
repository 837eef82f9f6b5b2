-- units_by_category: the expected result, stated in SQL over the tables.
SELECT category_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(quantity * unit_price) AS BIGINT) AS revenue, CAST(sum(line_total) AS BIGINT) AS amount
FROM pos_lines
GROUP BY 1
