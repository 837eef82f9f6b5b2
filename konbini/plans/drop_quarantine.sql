-- drop_quarantine: the expected result, stated in SQL over the tables.
WITH delivered AS (
  SELECT drop_file, line_no, min(received_at) AS received_at, min(line) AS line FROM pos_drops GROUP BY 1, 2
), split AS (
  SELECT *, string_split(regexp_replace(line, ',+\z', ''), ',') AS f FROM delivered
), checked AS (
  SELECT *, CASE WHEN len(f) < 20 THEN 'short_row' WHEN CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS BIGINT) END IS NULL THEN 'bad_measure' END AS reason
  FROM split
)
SELECT drop_file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
