-- store_hour_traffic: the expected result, stated in SQL over the tables.
SELECT location, weekday_flag, sale_hour, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS BIGINT) AS amount
FROM pos_lines
GROUP BY 1, 2, 3
