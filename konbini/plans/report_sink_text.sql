-- report_sink_text: the expected result, stated in SQL over the tables.
SELECT item_name || chr(9) || CAST(sum(quantity) AS VARCHAR) AS line
FROM pos_lines
WHERE category_name = 'おにぎり・おむすび'
GROUP BY item_name
