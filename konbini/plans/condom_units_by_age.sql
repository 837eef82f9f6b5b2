-- condom_units_by_age: the expected result, stated in SQL over the tables.
SELECT buyer_age AS buyer_age, CAST(sum(quantity) AS BIGINT) AS units
FROM pos_lines
WHERE category_name = 'コンドーム・スキン'
GROUP BY 1
