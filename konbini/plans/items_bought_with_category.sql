-- items_bought_with_category: the expected result, stated in SQL over the tables.
WITH anchor AS (
  SELECT DISTINCT receipt_id FROM pos_lines WHERE category_name = 'おにぎり・おむすび'
)
SELECT item_name, category_name, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT receipt_id) AS receipts
FROM pos_lines
WHERE receipt_id IN (SELECT receipt_id FROM anchor) AND category_name <> 'おにぎり・おむすび'
GROUP BY 1, 2
