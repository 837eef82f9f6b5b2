-- store_daily_sales: the expected result, stated in SQL over the tables.
SELECT location, sale_year || sale_month || sale_day AS sale_date, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
  CAST(sum(line_total) AS BIGINT) AS amount
FROM pos_lines
GROUP BY 1, 2
