-- filter_category: the expected result, stated in SQL over the tables.
SELECT * FROM pos_lines WHERE category_name = 'おにぎり・おむすび'
