-- avg_payment_by_sex_age: the expected result, stated in SQL over the tables.
WITH r AS (
  SELECT receipt_id, max(buyer_sex) AS buyer_sex, max(buyer_age) AS buyer_age, sum(line_total) AS total FROM pos_lines GROUP BY 1
)
SELECT buyer_sex, buyer_age, count(*) AS receipts, CAST(CAST(sum(total) AS BIGINT) // count(*) AS BIGINT) AS avg_payment
FROM r
GROUP BY 1, 2
