-- item_pair_receipts: the expected result, stated in SQL over the tables.
WITH r AS (SELECT DISTINCT receipt_id, item_name FROM pos_lines)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS receipts
FROM r AS a JOIN r AS b ON a.receipt_id = b.receipt_id AND a.item_name < b.item_name
GROUP BY 1, 2
