-- report_scan: the expected result, stated in SQL over the tables.
SELECT receipt_id, item_name, quantity, category_name
FROM pos_lines
WHERE receipt_id IN (SELECT receipt_id FROM pos_lines WHERE (contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル')))
