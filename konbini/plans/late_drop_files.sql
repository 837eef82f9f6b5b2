-- late_drop_files: the expected result, stated in SQL over the tables.
WITH f AS (
  SELECT drop_file, CAST(regexp_extract(drop_file, 'drops/(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS sale_day, min(received_at) AS first_received_at
  FROM pos_drops GROUP BY 1
), d AS (
  SELECT *, CAST(floor(date_diff('second', CAST(sale_day + INTERVAL 1 DAY AS TIMESTAMP), first_received_at) / 3600) AS BIGINT) AS delay_hours FROM f
)
SELECT * FROM d WHERE delay_hours > 168
