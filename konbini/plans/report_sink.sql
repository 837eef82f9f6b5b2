-- report_sink: the expected result, stated in SQL over the tables.
SELECT CAST(CAST(sum(quantity) AS BIGINT) AS VARCHAR) || chr(9) || item_name || ',' || category_name AS line
FROM pos_lines
WHERE receipt_id IN (SELECT receipt_id FROM pos_lines WHERE (contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル')))
  AND NOT (contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル'))
GROUP BY item_name, category_name
