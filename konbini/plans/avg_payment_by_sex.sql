-- avg_payment_by_sex: the expected result, stated in SQL over the tables.
WITH receipts AS (
  SELECT receipt_id, max(buyer_sex) AS buyer_sex, sum(line_total) AS total
  FROM pos_lines GROUP BY 1
)
SELECT buyer_sex, CAST(CAST(sum(total) AS BIGINT) // count(*) AS BIGINT) AS avg_payment
FROM receipts
GROUP BY 1
