WITH per_price AS (
    SELECT item_name, category_name, date_trunc('week', sale_date)::DATE AS week, unit_price, count(*) AS n
    FROM priced_sales GROUP BY ALL
), weekly AS (
    SELECT *, sum(n) OVER (PARTITION BY item_name, category_name, week) AS n_all FROM per_price
), set_prices AS (
    SELECT item_name, category_name, week, unit_price,
           lag(unit_price) OVER (PARTITION BY item_name, category_name ORDER BY week) AS old_price
    FROM weekly WHERE n >= 2 AND 2 * n > n_all
), changes AS (
    SELECT * FROM set_prices WHERE old_price IS DISTINCT FROM unit_price
)
SELECT s.store_code, s.sale_date, s.item_name, s.category_name, s.unit_price, s.quantity,
       c.unit_price AS price_in_force, c.week AS in_force_since
FROM priced_sales s ASOF LEFT JOIN changes c
  ON s.item_name = c.item_name AND s.category_name = c.category_name AND s.sale_date >= c.week
