-- hourly_category_mix: the expected result, stated in SQL over the tables.
WITH c AS (
  SELECT sale_hour, category_name, count(DISTINCT receipt_id) AS receipts FROM pos_lines GROUP BY 1, 2
), h AS (
  SELECT sale_hour, count(DISTINCT receipt_id) AS hour_receipts FROM pos_lines GROUP BY 1
)
SELECT c.sale_hour, c.category_name, c.receipts, h.hour_receipts, c.receipts / h.hour_receipts AS share
FROM c JOIN h ON c.sale_hour = h.sale_hour
