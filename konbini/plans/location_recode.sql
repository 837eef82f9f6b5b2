-- location_recode: the expected result, stated in SQL over the tables.
SELECT receipt_id, location, CASE location WHEN 'オフィス街1' THEN '1' WHEN '駅前1' THEN '2' WHEN 'ロードサイド1' THEN '3' WHEN '住宅街1' THEN '4' ELSE 'Bad Status' END AS location_code
FROM pos_lines
