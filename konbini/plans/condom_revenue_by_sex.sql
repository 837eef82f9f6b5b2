-- condom_revenue_by_sex: the expected result, stated in SQL over the tables.
SELECT buyer_sex, CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
FROM pos_lines
WHERE category_name = 'コンドーム・スキン'
GROUP BY 1
