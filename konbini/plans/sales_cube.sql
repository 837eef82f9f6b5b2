SELECT location, sale_year || sale_month AS year_month, category_name,
       count(*) AS lines, count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units,
       sum(quantity * unit_price) AS revenue, sum(line_total) AS amount
FROM pos_lines
GROUP BY CUBE (location, sale_year || sale_month, category_name)
HAVING count(*) > 0
