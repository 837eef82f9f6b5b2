-- price_change_effect: the expected result, stated in SQL over the tables.
WITH counted AS (
  SELECT item_name, category_name, CAST(date_trunc('week', sale_date) AS DATE) AS week, unit_price, count(*) AS n FROM priced_sales GROUP BY 1, 2, 3, 4
), weekly AS (
  SELECT item_name, category_name, week, unit_price AS price FROM counted
  QUALIFY row_number() OVER (PARTITION BY item_name, category_name, week ORDER BY n DESC, unit_price) = 1
), changes AS (
  SELECT a.item_name, a.category_name, a.week AS change_week,
    min(b.price) FILTER (b.week < a.week) AS old_price, a.price AS new_price
  FROM weekly a JOIN weekly b ON a.item_name = b.item_name AND a.category_name = b.category_name AND b.week BETWEEN a.week - 28 AND a.week + 27
  WHERE a.week - 28 >= (SELECT min(sale_date) FROM priced_sales) AND a.week + 27 <= (SELECT max(sale_date) FROM priced_sales)
  GROUP BY ALL
  HAVING count(DISTINCT b.price) FILTER (b.week < a.week) = 1 AND count(DISTINCT b.price) FILTER (b.week >= a.week) = 1
)
SELECT c.*, coalesce(sum(s.quantity) FILTER (s.sale_date < change_week), 0) / 28 AS daily_units_before,
  coalesce(sum(s.quantity) FILTER (s.sale_date >= change_week), 0) / 28 AS daily_units_after
FROM changes c JOIN priced_sales s ON c.item_name = s.item_name AND c.category_name = s.category_name
  AND s.sale_date BETWEEN change_week - 28 AND change_week + 27
WHERE old_price <> new_price
GROUP BY ALL
