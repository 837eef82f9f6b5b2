-- alcohol_basket_lines: the expected result, stated in SQL over the tables.
SELECT receipt_id, item_name, quantity, category_name
FROM pos_lines
WHERE receipt_id IN (SELECT receipt_id FROM pos_lines WHERE (category_name LIKE '%ビール%' OR category_name LIKE '%酒%' OR category_name LIKE '%チューハイ%' OR category_name LIKE '%ワイン%' OR category_name LIKE '%ウイスキー%' OR category_name LIKE '%カクテル%'))
