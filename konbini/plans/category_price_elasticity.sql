-- category_price_elasticity: the expected result, stated in SQL over the tables.
WITH sales AS (
  SELECT *, CAST(date_trunc('week', sale_date) AS DATE) AS week FROM priced_sales
), whole AS (
  SELECT * FROM sales
  WHERE week >= (SELECT min(sale_date) FROM priced_sales) AND week + 6 <= (SELECT max(sale_date) FROM priced_sales)
), items AS (
  SELECT category_name, item_name, week, avg(unit_price) AS price FROM whole GROUP BY 1, 2, 3
), units AS (
  SELECT category_name, week, sum(quantity) AS units FROM whole GROUP BY 1, 2
), priced AS (
  SELECT a.category_name, a.week, avg(a.price) AS earlier, avg(b.price) AS later
  FROM items a JOIN items b ON a.category_name = b.category_name AND a.item_name = b.item_name AND b.week = a.week + 7
  GROUP BY 1, 2
), pairs AS (
  SELECT p.category_name, ln(v.units / u.units) AS units_change, ln(later / earlier) AS price_change
  FROM priced p JOIN units u ON u.category_name = p.category_name AND u.week = p.week
  JOIN units v ON v.category_name = p.category_name AND v.week = p.week + 7
  WHERE u.units > 0 AND v.units > 0 AND earlier > 0 AND later > 0
)
SELECT c.category_name, count(price_change) AS week_pairs,
  CASE WHEN count(price_change) >= 3 AND max(price_change) - min(price_change) > 0.000001 THEN regr_slope(units_change, price_change) END AS elasticity
FROM (SELECT DISTINCT category_name FROM priced_sales) c LEFT JOIN pairs ON pairs.category_name = c.category_name
GROUP BY 1
