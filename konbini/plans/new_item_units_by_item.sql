-- new_item_units_by_item: the expected result, stated in SQL over the tables.
SELECT item_name, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
WHERE category_name = '新規アイテム'
GROUP BY 1
