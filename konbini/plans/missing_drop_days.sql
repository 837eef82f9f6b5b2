-- missing_drop_days: the expected result, stated in SQL over the tables.
WITH f AS (
  SELECT DISTINCT regexp_extract(drop_file, '/([^/_]*)_[^/]*$', 1) AS store, CAST(drop_file[7:16] AS DATE) AS day FROM pos_drops
), calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f
), missing AS (
  SELECT store, day FROM (SELECT DISTINCT store FROM f) CROSS JOIN calendar EXCEPT SELECT store, day FROM f
), runs AS (
  SELECT store, day, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT store, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM runs GROUP BY store, run
