-- receipt_reconciliation: the expected result, stated in SQL over the tables.
WITH distinct_lines AS (
  SELECT receipt_id, count(*) AS n FROM (SELECT DISTINCT * FROM pos_lines) GROUP BY 1
), l AS (
  SELECT receipt_id, count(*) AS lines, sum(line_total) AS amount FROM pos_lines GROUP BY 1
), both_sides AS (
  SELECT coalesce(l.receipt_id, h.receipt_id) AS receipt_id,
    CASE WHEN h.receipt_id IS NULL THEN 'no_head' WHEN l.receipt_id IS NULL THEN 'no_lines'
      WHEN lines <> line_count THEN 'line_count' WHEN l.amount <> h.amount THEN 'amount' END AS finding,
    coalesce(lines, 0) AS lines, coalesce(lines - n, 0) AS repeated_lines, line_count AS head_lines,
    coalesce(l.amount, 0) AS amount, h.amount AS head_amount
  FROM l LEFT JOIN distinct_lines d ON d.receipt_id = l.receipt_id FULL JOIN receipt_heads h ON h.receipt_id = l.receipt_id
)
SELECT * FROM both_sides WHERE finding IS NOT NULL
