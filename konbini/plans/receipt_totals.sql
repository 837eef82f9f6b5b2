-- receipt_totals: the expected result, stated in SQL over the tables.
SELECT receipt_id, max(buyer_sex) AS buyer_sex, CAST(sum(line_total) AS BIGINT) AS receipt_total
FROM pos_lines
GROUP BY 1
