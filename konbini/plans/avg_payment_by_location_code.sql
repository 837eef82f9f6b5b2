-- avg_payment_by_location_code: the expected result, stated in SQL over the tables.
WITH r AS (
  SELECT receipt_id, max(location) AS location, sum(line_total) AS total FROM pos_lines GROUP BY 1
)
SELECT CASE location WHEN 'オフィス街1' THEN '1' WHEN '駅前1' THEN '2' WHEN 'ロードサイド1' THEN '3' WHEN '住宅街1' THEN '4' ELSE 'Bad Status' END AS location_code, count(*) AS receipts, CAST(CAST(sum(total) AS BIGINT) // count(*) AS BIGINT) AS avg_payment
FROM r
GROUP BY 1
