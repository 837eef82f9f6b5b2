-- basket_size_distribution: the expected result, stated in SQL over the tables.
WITH r AS (
  SELECT receipt_id, count(*) AS lines, sum(quantity) AS units, sum(line_total) AS amount FROM pos_lines GROUP BY 1
)
SELECT lines, count(*) AS receipts, CAST(sum(units) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS amount
FROM r
GROUP BY 1
