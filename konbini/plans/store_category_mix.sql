-- store_category_mix: the expected result, stated in SQL over the tables.
WITH c AS (
  SELECT location, category_name, count(*) AS lines, CAST(sum(line_total) AS BIGINT) AS amount
  FROM pos_lines GROUP BY 1, 2
), s AS (
  SELECT *, lines / sum(lines) OVER (PARTITION BY location) AS store_share,
    sum(lines) OVER (PARTITION BY category_name) / sum(lines) OVER () AS chain_share
  FROM c
)
SELECT location, category_name, lines, amount, store_share, chain_share, store_share / chain_share AS mix_index FROM s
