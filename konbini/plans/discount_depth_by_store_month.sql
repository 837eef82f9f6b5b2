-- discount_depth_by_store_month: the expected result, stated in SQL over the tables.
WITH g AS (
  SELECT location, sale_year || sale_month AS year_month, count(*) AS lines,
    count(*) FILTER (WHERE line_total < quantity * unit_price) AS discounted_lines,
    CAST(sum(quantity * unit_price) AS BIGINT) AS list_amount, CAST(sum(line_total) AS BIGINT) AS charged_amount
  FROM pos_lines GROUP BY 1, 2
)
SELECT *, CASE WHEN list_amount <> 0 THEN 1.0 - charged_amount / list_amount END AS depth FROM g
