-- exclude_category_keywords: the expected result, stated in SQL over the tables.
SELECT * FROM pos_lines WHERE NOT coalesce((contains(category_name, 'ビール') OR contains(category_name, '酒') OR contains(category_name, 'チューハイ') OR contains(category_name, 'ワイン') OR contains(category_name, 'ウイスキー') OR contains(category_name, 'カクテル')), false)
