-- drop_redeliveries: the expected result, stated in SQL over the tables.
WITH d AS (
  SELECT drop_file, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, count(DISTINCT line_no) AS lines
  FROM pos_drops GROUP BY 1
)
SELECT * FROM d WHERE deliveries >= 2
