-- pos_lines_quality_profile: the expected result, stated in SQL over the tables.
SELECT 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(location, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(location, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT location) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'receipt_id' AS column_name, count(*) AS rows, count(*) - count(receipt_id) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(receipt_id, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(receipt_id, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT receipt_id) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_year' AS column_name, count(*) AS rows, count(*) - count(sale_year) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_year, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_year, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_year) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_month' AS column_name, count(*) AS rows, count(*) - count(sale_month) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_month, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_month, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_month) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_day' AS column_name, count(*) AS rows, count(*) - count(sale_day) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_day, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_day, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_day) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'weekday_flag' AS column_name, count(*) AS rows, count(*) - count(weekday_flag) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(weekday_flag, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(weekday_flag, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT weekday_flag) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'holiday_flag' AS column_name, count(*) AS rows, count(*) - count(holiday_flag) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(holiday_flag, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(holiday_flag, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT holiday_flag) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_hour' AS column_name, count(*) AS rows, count(*) - count(sale_hour) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_hour, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_hour, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_hour) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_minute' AS column_name, count(*) AS rows, count(*) - count(sale_minute) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_minute, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_minute, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_minute) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'sale_second' AS column_name, count(*) AS rows, count(*) - count(sale_second) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(sale_second, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(sale_second, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT sale_second) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'buyer_sex' AS column_name, count(*) AS rows, count(*) - count(buyer_sex) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(buyer_sex, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(buyer_sex, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT buyer_sex) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'buyer_age' AS column_name, count(*) AS rows, count(*) - count(buyer_age) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(buyer_age, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(buyer_age, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT buyer_age) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'item_name' AS column_name, count(*) AS rows, count(*) - count(item_name) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(item_name, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(item_name, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT item_name) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'jan_code' AS column_name, count(*) AS rows, count(*) - count(jan_code) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(jan_code, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(jan_code, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT jan_code) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'unit_price' AS column_name, count(*) AS rows, count(*) - count(unit_price) AS nulls, CAST(0 AS BIGINT) AS blanks,
  CAST(0 AS BIGINT) AS edge_blank, count(DISTINCT CAST(unit_price AS VARCHAR)) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, CAST(0 AS BIGINT) AS blanks,
  CAST(0 AS BIGINT) AS edge_blank, count(DISTINCT CAST(quantity AS VARCHAR)) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'line_total' AS column_name, count(*) AS rows, count(*) - count(line_total) AS nulls, CAST(0 AS BIGINT) AS blanks,
  CAST(0 AS BIGINT) AS edge_blank, count(DISTINCT CAST(line_total AS VARCHAR)) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'maker' AS column_name, count(*) AS rows, count(*) - count(maker) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(maker, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(maker, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT maker) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'category_code' AS column_name, count(*) AS rows, count(*) - count(category_code) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(category_code, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(category_code, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT category_code) AS distinct_values FROM pos_lines
UNION ALL
SELECT 'category_name' AS column_name, count(*) AS rows, count(*) - count(category_name) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(category_name, '[ \t\x{3000}]*')) AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE regexp_matches(category_name, '^[ \t\x{3000}]|[ \t\x{3000}]$')) AS BIGINT) AS edge_blank, count(DISTINCT category_name) AS distinct_values FROM pos_lines
