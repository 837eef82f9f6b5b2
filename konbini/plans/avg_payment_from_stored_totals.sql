-- avg_payment_from_stored_totals: the expected result, stated in SQL over the tables.
WITH t AS (
SELECT file, line_no, split_part(line, chr(9), 1) AS buyer_sex,
  CASE WHEN position(chr(9) IN line) > 0 THEN CASE WHEN regexp_full_match(string_split(line, chr(9))[2], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, chr(9))[2] AS BIGINT) END END AS receipt_total
FROM report_files WHERE report = 'receipt_totals'
)
SELECT buyer_sex, CAST(CAST(sum(receipt_total) AS BIGINT) // count(*) AS BIGINT) AS avg_payment
FROM t
GROUP BY 1
