-- money_measure_gap_by_category: the expected result, stated in SQL over the tables.
SELECT category_name, count(*) AS lines, count(*) FILTER (WHERE line_total IS DISTINCT FROM quantity * unit_price) AS differing_lines,
  CAST(sum(quantity * unit_price) AS BIGINT) AS revenue, CAST(sum(line_total) AS BIGINT) AS amount,
  CAST(sum(quantity * unit_price) - sum(line_total) AS BIGINT) AS gap
FROM pos_lines
GROUP BY 1
