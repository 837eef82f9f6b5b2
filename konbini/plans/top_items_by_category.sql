-- top_items_by_category: the expected result, stated in SQL over the tables.
WITH per_item AS (
  SELECT category_name, item_name, CAST(sum(quantity) AS BIGINT) AS units FROM pos_lines GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY units DESC, item_name ASC) AS INTEGER) AS rank FROM per_item
)
SELECT category_name, rank, item_name, units FROM ranked WHERE rank <= 10
