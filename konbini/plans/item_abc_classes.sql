-- item_abc_classes: the expected result, stated in SQL over the tables.
WITH p AS (
  SELECT item_name, category_name, sum(quantity * unit_price) AS revenue FROM pos_lines GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_revenue, sum(revenue) OVER () AS total
  FROM p WINDOW w AS (ORDER BY revenue DESC, category_name, item_name)
)
SELECT item_name, category_name, revenue, rank, cumulative_revenue,
  CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * total THEN 'A' WHEN 100 * (cumulative_revenue - revenue) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM r
