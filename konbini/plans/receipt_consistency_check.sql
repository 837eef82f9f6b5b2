-- receipt_consistency_check: the expected result, stated in SQL over the tables.
WITH g AS (
  SELECT receipt_id, count(*) AS lines, list_filter([CASE WHEN count(DISTINCT location) + (CASE WHEN count(*) > count(location) THEN 1 ELSE 0 END) > 1 THEN 'location' END, CASE WHEN count(DISTINCT sale_year) + (CASE WHEN count(*) > count(sale_year) THEN 1 ELSE 0 END) > 1 THEN 'sale_year' END, CASE WHEN count(DISTINCT sale_month) + (CASE WHEN count(*) > count(sale_month) THEN 1 ELSE 0 END) > 1 THEN 'sale_month' END, CASE WHEN count(DISTINCT sale_day) + (CASE WHEN count(*) > count(sale_day) THEN 1 ELSE 0 END) > 1 THEN 'sale_day' END, CASE WHEN count(DISTINCT sale_hour) + (CASE WHEN count(*) > count(sale_hour) THEN 1 ELSE 0 END) > 1 THEN 'sale_hour' END, CASE WHEN count(DISTINCT sale_minute) + (CASE WHEN count(*) > count(sale_minute) THEN 1 ELSE 0 END) > 1 THEN 'sale_minute' END, CASE WHEN count(DISTINCT sale_second) + (CASE WHEN count(*) > count(sale_second) THEN 1 ELSE 0 END) > 1 THEN 'sale_second' END, CASE WHEN count(DISTINCT buyer_sex) + (CASE WHEN count(*) > count(buyer_sex) THEN 1 ELSE 0 END) > 1 THEN 'buyer_sex' END, CASE WHEN count(DISTINCT buyer_age) + (CASE WHEN count(*) > count(buyer_age) THEN 1 ELSE 0 END) > 1 THEN 'buyer_age' END], lambda x: x IS NOT NULL) AS mixed
  FROM pos_lines GROUP BY 1
)
SELECT receipt_id, lines, mixed FROM g WHERE len(mixed) > 0
