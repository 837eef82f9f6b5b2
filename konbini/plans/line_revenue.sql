-- line_revenue: the expected result, stated in SQL over the tables.
SELECT receipt_id, item_name, category_name, quantity, unit_price, line_total, quantity * unit_price AS revenue
FROM pos_lines
