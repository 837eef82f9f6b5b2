-- month_close_restatement: the expected result, stated in SQL over the tables.
WITH delivered AS (
  SELECT drop_file, line_no, min(received_at) AS received_at, min(line) AS line FROM pos_drops GROUP BY 1, 2
), split AS (
  SELECT *, string_split(regexp_replace(line, ',+\z', ''), ',') AS f FROM delivered
), measured AS (
  SELECT *, list_transform(f[15:17], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS m FROM split
), files AS (
  SELECT drop_file, drop_file[7:13] AS sale_month, min(received_at) AS arrived,
    coalesce(sum(CASE WHEN len(f) >= 20 AND m[1] IS NOT NULL AND m[2] IS NOT NULL THEN m[3] END), 0) AS amount
  FROM measured GROUP BY 1
), dated AS (
  SELECT *, arrived >= CAST(sale_month || '-08' AS TIMESTAMP) + INTERVAL 1 MONTH AS late FROM files
)
SELECT sale_month, count(*) AS files, count(*) FILTER (late) AS late_files,
  sum(CASE WHEN late THEN 0 ELSE amount END) AS amount_at_close, sum(amount) AS amount
FROM dated GROUP BY 1
