-- alcohol_receipt_share_by_hour: the expected result, stated in SQL over the tables.
SELECT sale_hour, count(DISTINCT receipt_id) AS receipts, count(DISTINCT receipt_id) FILTER (WHERE (contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル'))) AS alcohol_receipts,
  count(DISTINCT receipt_id) FILTER (WHERE (contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル'))) / count(DISTINCT receipt_id) AS share
FROM pos_lines
GROUP BY 1
