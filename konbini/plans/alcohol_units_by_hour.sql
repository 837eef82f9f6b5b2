-- alcohol_units_by_hour: the expected result, stated in SQL over the tables.
SELECT sale_hour, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
WHERE (category_name LIKE '%ビール%' OR category_name LIKE '%酒%' OR category_name LIKE '%チューハイ%' OR category_name LIKE '%ワイン%' OR category_name LIKE '%ウイスキー%' OR category_name LIKE '%カクテル%')
GROUP BY 1
