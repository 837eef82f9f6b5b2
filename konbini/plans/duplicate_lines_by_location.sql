-- duplicate_lines_by_location: the expected result, stated in SQL over the tables.
WITH d AS (
  SELECT location, receipt_id, sale_year, sale_month, sale_day, weekday_flag, holiday_flag, sale_hour, sale_minute, sale_second, buyer_sex, buyer_age, item_name, jan_code, unit_price, quantity, line_total, maker, category_code, category_name, count(*) AS copies FROM pos_lines GROUP BY ALL
)
SELECT location, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_lines
FROM d
GROUP BY 1
