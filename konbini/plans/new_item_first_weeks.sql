-- new_item_first_weeks: the expected result, stated in SQL over the tables.
WITH d AS (
  SELECT item_name, receipt_id, quantity,
    CAST(try_cast(try_cast(sale_year AS INTEGER) || '-' || try_cast(sale_month AS INTEGER) || '-' || try_cast(sale_day AS INTEGER) AS DATE) AS DATE) AS date
  FROM pos_lines WHERE category_name = '新規アイテム'
), daily AS (
  SELECT item_name, date, sum(quantity) AS units FROM d WHERE date IS NOT NULL GROUP BY 1, 2
), periods AS (
  SELECT a.item_name, a.date, sum(b.units) AS next_units
  FROM daily a JOIN daily b ON a.item_name = b.item_name AND date_diff('day', a.date, b.date) BETWEEN 0 AND 27
  GROUP BY 1, 2
), usual AS (
  SELECT item_name, avg(next_units) AS usual_units FROM periods GROUP BY 1
), f AS (
  SELECT item_name, coalesce(min(date) FILTER (next_units >= 0.1 * usual_units), min(date)) AS first_sale_date
  FROM periods JOIN usual USING (item_name) GROUP BY 1
)
SELECT d.item_name, f.first_sale_date,
  CAST(coalesce(sum(quantity) FILTER (d.date >= f.first_sale_date), 0) AS BIGINT) AS units,
  count(DISTINCT receipt_id) FILTER (d.date >= f.first_sale_date) AS receipts,
  CAST(coalesce(sum(quantity) FILTER (d.date < f.first_sale_date), 0) AS BIGINT) AS earlier_units
FROM d JOIN f ON d.item_name = f.item_name
WHERE d.date IS NOT NULL AND date_diff('day', f.first_sale_date, d.date) < 28
GROUP BY 1, 2
