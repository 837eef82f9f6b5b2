-- basket_report_scan: the expected result, stated in SQL over the tables.
WITH b AS (
  SELECT file, line_no, split_part(line, chr(9), 1) AS receipt_id,
    CASE WHEN position(chr(9) IN line) > 0 THEN string_split(substr(line, position(chr(9) IN line) + 1), ',') END AS f
  FROM report_files WHERE report = 'alcohol_baskets'
)
SELECT file, line_no, receipt_id, f[1] AS item_name, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS quantity, f[3] AS category_name
FROM b
