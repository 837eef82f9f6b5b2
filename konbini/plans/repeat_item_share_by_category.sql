-- repeat_item_share_by_category: the expected result, stated in SQL over the tables.
WITH per_item AS (
  SELECT category_name, receipt_id, item_name, sum(quantity) AS units FROM pos_lines GROUP BY 1, 2, 3
), per_receipt AS (
  SELECT category_name, receipt_id, max(CASE WHEN units >= 2 THEN 1 ELSE 0 END) AS repeat FROM per_item GROUP BY 1, 2
)
SELECT category_name, count(*) AS receipts, CAST(sum(repeat) AS BIGINT) AS repeat_receipts, sum(repeat) / count(*) AS share
FROM per_receipt
GROUP BY 1
