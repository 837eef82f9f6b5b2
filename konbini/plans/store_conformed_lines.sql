-- store_conformed_lines: the expected result, stated in SQL over the tables.
WITH headed AS (
  SELECT location, store_code, count(*) AS n FROM pos_lines JOIN receipt_heads USING (receipt_id) GROUP BY 1, 2
), codes AS (
  SELECT location, store_code FROM headed QUALIFY row_number() OVER (PARTITION BY location ORDER BY n DESC, store_code) = 1
), names AS (
  SELECT store_code, location AS store_name FROM headed QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY n DESC, location) = 1
), coded AS (
  SELECT l.*, coalesce(h.store_code, c.store_code) AS store_code
  FROM pos_lines l LEFT JOIN receipt_heads h ON h.receipt_id = l.receipt_id LEFT JOIN codes c ON c.location = l.location
)
SELECT coded.*, coalesce(n.store_name, location) AS store_name FROM coded LEFT JOIN names n ON n.store_code = coded.store_code
