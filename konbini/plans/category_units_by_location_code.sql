-- category_units_by_location_code: the expected result, stated in SQL over the tables.
SELECT category_name, CASE location WHEN 'オフィス街1' THEN '1' WHEN '駅前1' THEN '2' WHEN 'ロードサイド1' THEN '3' WHEN '住宅街1' THEN '4' ELSE 'Bad Status' END AS location_code, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
GROUP BY 1, 2
